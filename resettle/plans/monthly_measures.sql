-- Billed and definitive measures per pair and month.
SELECT owner_code, tender, generator, block, group_id, month, billed_energy_kwh, billed_energy_amount,
       billed_power_kw, billed_power_amount, definitive_energy_kwh, definitive_energy_amount,
       definitive_power_kw, definitive_power_amount, issued_rows, definitive_rows
FROM measures
