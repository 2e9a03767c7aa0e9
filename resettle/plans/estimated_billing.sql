-- First-format lines priced at the price in force of their busbar.
, prices AS (
    SELECT DISTINCT month, lower(rtrim(generator)) AS p_gen, lower(rtrim(block)) AS p_block, lower(rtrim(busbar)) AS p_busbar,
           busbar_hv, decree, indexation, power_usd_kw, factor_energy, factor_power,
           CAST(price_energy AS DOUBLE) AS pe, CAST(price_power AS DOUBLE) AS pp
    FROM busbar_prices WHERE owner_code = 'NRT' AND price_set = 'in_force'
)
SELECT v.owner_code, v.tender, v.generator, v.block, v.group_id, v.group_name, 1 AS format, v.header_id, v.line_id, v.month,
       v.dx, v.gx, v.contract_code, v.point, v.busbar_name, v.energy, v.power, pe AS price_energy, pe AS price_energy_adj,
       v.energy * pe AS total_energy, v.energy * pe AS total_energy_adj, pp AS price_power, pp AS price_power_adj,
       v.power * pp AS total_power, v.power * pp AS total_power_adj
FROM v1 v
JOIN ct c USING (owner_code, tender, generator, block)
LEFT JOIN prices p ON p.month = v.month AND p.p_gen = c.c_grid AND p.p_block = c.c_block AND p.p_busbar = lower(rtrim(v.busbar_name))
