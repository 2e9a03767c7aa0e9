-- Issued energy and power invoice lines per pair, each line once.
SELECT * FROM issued
