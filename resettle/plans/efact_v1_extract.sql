-- Format-1 statements with their busbar lines, per contract, group and line.
SELECT owner_code, tender, generator, block, group_id, group_name, header_id, month, gx, contract_code, point,
       contract, line_id, busbar_name, energy, power, price_energy, price_energy_adj, total_energy,
       total_energy_adj, price_power, price_power_adj, total_power, total_power_adj
FROM v1
