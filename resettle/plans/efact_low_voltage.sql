-- Withdrawal-point quantities from formats 1 and 2.
SELECT * FROM low_voltage
