-- Null, empty or white-space-only values of the matching text columns.
WITH c AS (
    SELECT 'supply_contracts' AS table_name, 'gen_regulator_alias' AS column_name, count(*) AS rows,
           count(*) FILTER (WHERE gen_regulator_alias IS NULL OR NOT regexp_matches(gen_regulator_alias, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS blank
    FROM supply_contracts
    UNION ALL SELECT 'supply_contracts', 'gen_invoice_alias', count(*),
           count(*) FILTER (WHERE gen_invoice_alias IS NULL OR NOT regexp_matches(gen_invoice_alias, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM supply_contracts
    UNION ALL SELECT 'supply_contracts', 'gen_grid_alias', count(*),
           count(*) FILTER (WHERE gen_grid_alias IS NULL OR NOT regexp_matches(gen_grid_alias, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM supply_contracts
    UNION ALL SELECT 'efact_headers', 'gx', count(*),
           count(*) FILTER (WHERE gx IS NULL OR NOT regexp_matches(gx, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM efact_headers
    UNION ALL SELECT 'efact_headers', 'dist_name', count(*),
           count(*) FILTER (WHERE dist_name IS NULL OR NOT regexp_matches(dist_name, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM efact_headers
    UNION ALL SELECT 'invoices', 'company', count(*),
           count(*) FILTER (WHERE company IS NULL OR NOT regexp_matches(company, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM invoices
    UNION ALL SELECT 'invoices', 'block', count(*),
           count(*) FILTER (WHERE block IS NULL OR NOT regexp_matches(block, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM invoices
    UNION ALL SELECT 'invoices', 'concept', count(*),
           count(*) FILTER (WHERE concept IS NULL OR NOT regexp_matches(concept, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM invoices
    UNION ALL SELECT 'invoices', 'contract_name', count(*),
           count(*) FILTER (WHERE contract_name IS NULL OR NOT regexp_matches(contract_name, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    FROM invoices
)
SELECT table_name, column_name, rows, CAST(blank AS BIGINT) AS blank, blank = 0 AS passed FROM c
