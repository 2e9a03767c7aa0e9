-- Null, not-a-number and below-minimum counts for the checked numeric columns.
WITH c AS (
    SELECT 'invoices' AS table_name, 'quantity' AS column_name, count(*) AS rows,
           count(*) FILTER (WHERE quantity IS NULL) AS null_failures,
           count(*) FILTER (WHERE isnan(CAST(quantity AS DOUBLE))) AS nan_failures,
           count(*) FILTER (WHERE quantity < 0) AS range_failures FROM invoices
    UNION ALL
    SELECT 'invoices', 'price', count(*), count(*) FILTER (WHERE price IS NULL),
           count(*) FILTER (WHERE isnan(CAST(price AS DOUBLE))), count(*) FILTER (WHERE price < 0) FROM invoices
    UNION ALL
    SELECT 'efact_lines', 'energy', count(*), count(*) FILTER (WHERE energy IS NULL),
           count(*) FILTER (WHERE isnan(CAST(energy AS DOUBLE))), count(*) FILTER (WHERE energy < 0) FROM efact_lines
    UNION ALL
    SELECT 'efact_lines', 'price_energy', count(*), 0,
           count(*) FILTER (WHERE isnan(CAST(price_energy AS DOUBLE))), count(*) FILTER (WHERE price_energy < 0) FROM efact_lines
    UNION ALL
    SELECT 'efact_coded', 'epc', count(*), 0,
           count(*) FILTER (WHERE isnan(CAST(epc AS DOUBLE))), count(*) FILTER (WHERE epc < 0) FROM efact_coded
    UNION ALL
    SELECT 'efact_pnp', 'usd_rate', count(*), count(*) FILTER (WHERE usd_rate IS NULL),
           count(*) FILTER (WHERE isnan(CAST(usd_rate AS DOUBLE))), count(*) FILTER (WHERE usd_rate < 1) FROM efact_pnp
)
SELECT table_name, column_name, rows, CAST(null_failures AS BIGINT) AS null_failures,
       CAST(nan_failures AS BIGINT) AS nan_failures, CAST(range_failures AS BIGINT) AS range_failures,
       CAST(null_failures + nan_failures + range_failures AS BIGINT) AS failed,
       null_failures + nan_failures + range_failures = 0 AS passed
FROM c
