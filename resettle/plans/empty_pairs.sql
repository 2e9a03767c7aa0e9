-- Report sections with no rows, per pair.
, sections AS (
    SELECT 'issued' AS section, owner_code, tender, generator, block, group_id FROM issued
    UNION SELECT 'issued_energy', owner_code, tender, generator, block, group_id FROM issued WHERE concept_class = 'Energía'
    UNION SELECT 'issued_power', owner_code, tender, generator, block, group_id FROM issued WHERE concept_class = 'Potencia'
    UNION SELECT 'definitive', owner_code, tender, generator, block, group_id FROM unified
    UNION SELECT 'low_voltage', owner_code, tender, generator, block, group_id FROM low_voltage
)
SELECT g.owner_code, g.tender, g.generator, g.block, g.group_id, s.section
FROM grid g CROSS JOIN (VALUES ('issued'), ('issued_energy'), ('issued_power'), ('definitive'), ('low_voltage')) s(section)
WHERE NOT EXISTS (
    SELECT 1 FROM sections x
    WHERE x.section = s.section AND x.owner_code = g.owner_code AND x.tender = g.tender AND x.generator = g.generator
      AND x.block = g.block AND x.group_id = g.group_id
)
