-- Every source's figure per pair and month.
, prices AS (SELECT min(price_id) AS price_id, * EXCLUDE (price_id) FROM busbar_prices WHERE owner_code = 'NRT' GROUP BY ALL),
ledger_sums AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, l.group_id, l.accrual_month AS month, sum(l.total_doc) AS amount
    FROM ledger l
    JOIN ct c ON c.owner_code = l.owner_code AND lower(rtrim(l.block)) = c.c_block
         AND (contains(lower(rtrim(l.company)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(l.company)), c.c_reg)))
    GROUP BY ALL
),
estimated AS (
    SELECT v.owner_code, v.tender, v.generator, v.block, v.group_id, v.month,
           sum(coalesce(v.energy * CAST(p.price_energy AS DOUBLE), 0) + coalesce(v.power * CAST(p.price_power AS DOUBLE), 0)) AS amount
    FROM v1 v
    JOIN ct c USING (owner_code, tender, generator, block)
    JOIN prices p ON p.price_set = 'in_force' AND p.month = v.month AND lower(rtrim(p.generator)) = lower(rtrim(c.gen_grid_alias))
         AND lower(rtrim(p.block)) = c.c_block AND lower(rtrim(p.busbar)) = lower(rtrim(v.busbar_name))
    GROUP BY ALL
),
meters AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, g.group_id, m.* EXCLUDE (owner_code, generator, block), m.generator AS company
    FROM metering m
    JOIN ct c ON c.owner_code = m.owner_code AND lower(rtrim(m.block)) = c.c_block
         AND (contains(lower(rtrim(m.generator)), c.c_gen) OR (c.c_grid IS NOT NULL AND contains(lower(rtrim(m.generator)), c.c_grid)))
    JOIN grp g ON lower(rtrim(g.group_name)) = lower(rtrim(m.distributor))
),
grid_amounts AS (
    SELECT m.owner_code, m.tender, m.generator, m.block, m.group_id, m.month,
           sum(amount) FILTER (price_set = 'in_force') AS in_force, sum(amount) FILTER (price_set = 'revised') AS revised
    FROM (
        SELECT m.owner_code, m.tender, m.generator, m.block, m.group_id, m.month, p.price_set,
               CAST(m.allocated AS DOUBLE) * CAST(CASE m.measure WHEN 'energy' THEN p.price_energy ELSE p.price_power END AS DOUBLE) AS amount
        FROM meters m
        JOIN prices p ON p.month = m.month AND contains(p.busbar, '220') AND lower(rtrim(p.generator)) = lower(rtrim(m.company))
             AND lower(rtrim(p.block)) = lower(rtrim(m.block)) AND lower(rtrim(p.busbar_hv)) = lower(rtrim(m.busbar_hv))
    ) m GROUP BY ALL
),
grid_low AS (
    SELECT owner_code, tender, generator, block, group_id, month, sum(-reading * share) AS kwh
    FROM (SELECT DISTINCT * EXCLUDE (reading_id, loss_factor, busbar_hv, allocated) FROM meters WHERE measure = 'energy') GROUP BY ALL
),
lv AS (SELECT owner_code, tender, generator, block, group_id, month, sum(energy_kwh) AS kwh FROM low_voltage GROUP BY ALL)
SELECT r.owner_code, r.tender, r.generator, r.block, r.group_id, r.month, r.billed AS issued,
       coalesce(CAST(l.amount AS DOUBLE), 0) AS ledger, coalesce(e.amount, 0) AS estimated, r.definitive AS efact,
       coalesce(g.in_force, 0) AS grid_in_force, coalesce(g.revised, 0) AS grid_revised,
       coalesce(lv.kwh, 0) AS efact_lv_kwh, coalesce(CAST(w.kwh AS DOUBLE), 0) AS grid_lv_kwh
FROM resettled r
LEFT JOIN ledger_sums l USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN estimated e USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN grid_amounts g USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN grid_low w USING (owner_code, tender, generator, block, group_id, month)
LEFT JOIN lv USING (owner_code, tender, generator, block, group_id, month)
