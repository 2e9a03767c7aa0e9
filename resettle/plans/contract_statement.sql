-- The monthly statement of each pair.
SELECT owner_code, tender, generator, block, group_id, month, billed_source, billed_energy_kwh, billed,
       definitive_source, definitive_energy_kwh, definitive, difference, days, rate, interest, total
FROM settled
