-- Energy withdrawn per pair and month by source.
, iss AS (SELECT owner_code, tender, generator, block, group_id, accrual_month AS month, sum(coalesce(energy, 0)) AS e FROM issued GROUP BY ALL),
hv AS (SELECT owner_code, tender, generator, block, group_id, month, sum(coalesce(energy, 0)) AS e FROM unified GROUP BY ALL),
lv AS (SELECT owner_code, tender, generator, block, group_id, month, sum(coalesce(energy_kwh, 0)) AS e FROM low_voltage GROUP BY ALL)
SELECT s.owner_code, s.tender, s.generator, s.block, s.group_id, s.month,
       coalesce(iss.e, 0.0) AS energy_issued_kwh, coalesce(hv.e, 0.0) AS energy_efact_hv_kwh,
       coalesce(lv.e, 0.0) AS energy_efact_lv_kwh, 0.0 AS energy_grid_hv_kwh, 0.0 AS energy_grid_lv_kwh
FROM spine s
LEFT JOIN iss USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN hv USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN lv USING (owner_code, tender, generator, block, group_id, month)
