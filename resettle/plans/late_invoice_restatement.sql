-- Pair-months changed by lines loaded at or after 2021-09-01.
SELECT owner_code, tender, generator, block, group_id, accrual_month AS month,
       coalesce(sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0)) FILTER (WHERE loaded_at < TIMESTAMP '2021-09-01'), 0.0) AS billed_at_cutoff,
       sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0)) AS billed_now,
       sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0))
         - coalesce(sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0)) FILTER (WHERE loaded_at < TIMESTAMP '2021-09-01'), 0.0) AS change,
       count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2021-09-01') AS late_lines
FROM issued GROUP BY owner_code, tender, generator, block, group_id, accrual_month
HAVING count(*) FILTER (WHERE loaded_at >= TIMESTAMP '2021-09-01') > 0
