-- Invoiced amount per pair and issued document.
SELECT owner_code, tender, generator, block, group_id, folio, min(accrual_month) AS accrual_month, count(*) AS lines,
       sum(coalesce(energy_amount, 0)) AS energy_amount, sum(coalesce(power_amount, 0)) AS power_amount,
       sum(coalesce(energy_amount, 0)) + sum(coalesce(power_amount, 0)) AS amount
FROM issued GROUP BY owner_code, tender, generator, block, group_id, folio
