-- Busbar lines with totals derived from quantity times price.
SELECT line_id, header_id, busbar_name, CAST(energy AS DOUBLE) AS energy, CAST(price_energy AS DOUBLE) AS price_energy,
       CAST(CAST(energy AS DECIMAL(38,4)) * price_energy AS DOUBLE) AS total_energy, CAST(total_energy AS DOUBLE) AS stored_total_energy,
       abs(total_energy - CAST(energy AS DECIMAL(38,4)) * price_energy) > 0.01 AS energy_mismatch,
       CAST(power AS DOUBLE) AS power, CAST(price_power AS DOUBLE) AS price_power,
       CAST(CAST(power AS DECIMAL(38,4)) * price_power AS DOUBLE) AS total_power, CAST(total_power AS DOUBLE) AS stored_total_power
FROM efact_lines
