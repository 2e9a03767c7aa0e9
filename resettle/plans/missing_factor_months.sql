-- Months with statements but a missing or null adjustment factor.
WITH months AS (
    SELECT month, count(*) AS n, 'h' AS src FROM efact_headers GROUP BY month
    UNION ALL SELECT efact_date, count(*), 'p' FROM efact_pnp GROUP BY efact_date
    UNION ALL SELECT efact_date, count(*), 'c' FROM efact_coded GROUP BY efact_date
), per_month AS (
    SELECT month, coalesce(sum(n) FILTER (WHERE src = 'h'), 0) AS header_rows,
           coalesce(sum(n) FILTER (WHERE src = 'p'), 0) AS pnp_rows,
           coalesce(sum(n) FILTER (WHERE src = 'c'), 0) AS coded_rows
    FROM months GROUP BY month
)
SELECT p.month, f.month IS NULL OR f.factor_energy IS NULL AS no_energy_factor,
       f.month IS NULL OR f.factor_power IS NULL AS no_power_factor,
       CAST(header_rows AS BIGINT) AS header_rows, CAST(pnp_rows AS BIGINT) AS pnp_rows, CAST(coded_rows AS BIGINT) AS coded_rows
FROM per_month p LEFT JOIN month_factors f ON f.month = p.month
WHERE f.month IS NULL OR f.factor_energy IS NULL OR f.factor_power IS NULL
