-- The stored re-settlement summary after a run: one row per pair of the owner.
SELECT owner_code, tender, generator, group_name AS distributor, block, group_id,
       coalesce(sum(total), 0.0) AS resettlement_efact, 0.0 AS resettlement_grid,
       coalesce(sum(total), 0.0) AS difference, DATE '2021-01-01' AS window_from, DATE '2021-06-01' AS window_to,
       TIMESTAMP '2022-07-01 00:00:00' AS created_at
FROM settled
GROUP BY owner_code, tender, generator, group_name, block, group_id
