-- Billed sums per pair and accrual month, as the stream leaves them once every line has arrived.
SELECT owner_code, tender, generator, block, group_id, accrual_month AS month,
       sum(coalesce(energy, 0)) AS energy_kwh, sum(coalesce(energy_amount, 0)) AS energy_amount,
       sum(coalesce(power, 0)) AS power_kw, sum(coalesce(power_amount, 0)) AS power_amount, count(*) AS lines
FROM issued GROUP BY ALL
