-- Allocated energy readings per pair at the prices in force and at revised prices.
, prices AS (
    SELECT DISTINCT price_set, month, lower(rtrim(generator)) AS p_gen, lower(rtrim(block)) AS p_block,
           lower(rtrim(busbar_hv)) AS p_hv, busbar, decree, indexation, power_usd_kw, factor_energy, factor_power,
           price_energy, price_power
    FROM busbar_prices WHERE owner_code = 'NRT'
)
SELECT g.owner_code, g.tender, g.generator, g.block, g.group_id, g.group_name, m.month, m.generator AS company, m.shift,
       m.meter_code AS meter_key, m.point, m.busbar_hv, m.block AS meter_block,
       CAST(m.reading AS DOUBLE) AS reading_kwh, CAST(m.allocated AS DOUBLE) AS allocated_kwh, CAST(m.share AS DOUBLE) AS share,
       c.busbar AS current_busbar, c.decree AS current_decree, CAST(c.price_energy AS DOUBLE) AS current_energy_price_adj,
       CAST(c.power_usd_kw AS DOUBLE) * CAST(c.indexation AS DOUBLE) AS current_power_price_indexed_usd_kw,
       CAST(m.allocated AS DOUBLE) * CAST(c.price_energy AS DOUBLE) AS current_energy_amount,
       r.busbar AS revised_busbar, r.decree AS revised_decree, CAST(r.price_energy AS DOUBLE) AS revised_energy_price_adj,
       CAST(m.allocated AS DOUBLE) * CAST(r.price_energy AS DOUBLE) AS revised_energy_amount
FROM metering m
JOIN grid g ON lower(rtrim(m.distributor)) = lower(rtrim(g.group_name)) AND lower(rtrim(m.block)) = lower(rtrim(g.block))
 AND (contains(lower(rtrim(m.generator)), lower(rtrim(g.generator)))
      OR contains(lower(rtrim(m.generator)), nullif(lower(rtrim(g.gen_grid_alias)), '')))
LEFT JOIN prices c ON c.price_set = 'in_force' AND c.month = m.month AND c.p_gen = lower(rtrim(m.generator))
 AND c.p_block = lower(rtrim(m.block)) AND c.p_hv = lower(rtrim(m.busbar_hv)) AND contains(c.busbar, '220')
LEFT JOIN prices r ON r.price_set = 'revised' AND r.month = m.month AND r.p_gen = lower(rtrim(m.generator))
 AND r.p_block = lower(rtrim(m.block)) AND r.p_hv = lower(rtrim(m.busbar_hv)) AND contains(r.busbar, '220')
WHERE m.measure = 'energy' AND m.owner_code = 'NRT' AND m.month BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
