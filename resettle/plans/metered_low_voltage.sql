-- Distinct low-voltage readings per pair; an energy reading has one stored row for each busbar.
SELECT DISTINCT g.owner_code, g.tender, g.generator, g.block, g.group_id, g.group_name, 'R_G' AS kind, m.month,
       m.generator AS company, m.owner_code AS owner, m.shift, m.meter_code AS meter_key, m.point,
       -CAST(m.reading AS DOUBLE) * CAST(m.share AS DOUBLE) AS consumption_kwh, CAST(m.share AS DOUBLE) AS share,
       -CAST(m.reading AS DOUBLE) AS reading_kwh, m.point AS point_lv, m.loss_factor AS increment
FROM metering m
JOIN grid g ON lower(rtrim(m.distributor)) = lower(rtrim(g.group_name)) AND lower(rtrim(m.block)) = lower(rtrim(g.block))
 AND (contains(lower(rtrim(m.generator)), lower(rtrim(g.generator)))
      OR contains(lower(rtrim(m.generator)), nullif(lower(rtrim(g.gen_grid_alias)), '')))
WHERE m.measure = 'energy' AND m.owner_code = 'NRT' AND m.month BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
