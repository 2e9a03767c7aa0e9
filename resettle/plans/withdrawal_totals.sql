-- Window totals of withdrawn energy per pair.
, iss AS (SELECT owner_code, tender, generator, block, group_id, sum(coalesce(energy, 0)) AS e FROM issued GROUP BY ALL),
hv AS (SELECT owner_code, tender, generator, block, group_id, sum(coalesce(energy, 0)) AS e FROM unified GROUP BY ALL),
lv AS (SELECT owner_code, tender, generator, block, group_id, sum(coalesce(energy_kwh, 0)) AS e FROM low_voltage GROUP BY ALL)
SELECT g.owner_code, g.tender, g.generator, g.group_name AS distributor, g.block, g.group_id,
       coalesce(iss.e, 0.0) AS energy_issued_kwh, coalesce(hv.e, 0.0) AS energy_efact_hv_kwh,
       coalesce(lv.e, 0.0) AS energy_efact_lv_kwh, 0.0 AS energy_grid_hv_kwh, 0.0 AS energy_grid_lv_kwh,
       DATE '2021-01-01' AS window_from, DATE '2021-06-01' AS window_to, TIMESTAMP '2022-07-01 00:00:00' AS created_at
FROM grid g
LEFT JOIN iss USING (owner_code, tender, generator, block, group_id)
LEFT JOIN hv USING (owner_code, tender, generator, block, group_id)
LEFT JOIN lv USING (owner_code, tender, generator, block, group_id)
