-- Month-by-contract matrix of monthly totals per group, with a total row.
, cells AS (
    SELECT group_id, group_name, month, gen_grid_alias || '_' || block AS label, total FROM settled
), monthly AS (
    SELECT group_id, group_name, month,
           coalesce(sum(total) FILTER (WHERE label = 'CerroTenue_S1'), 0.0) AS CerroTenue_S1,
           coalesce(sum(total) FILTER (WHERE label = 'CerroTenue_S1A'), 0.0) AS CerroTenue_S1A,
           coalesce(sum(total) FILTER (WHERE label = 'CerroTenue_S1B'), 0.0) AS CerroTenue_S1B,
           coalesce(sum(total) FILTER (WHERE label = 'CerroTenue_S3'), 0.0) AS CerroTenue_S3,
           coalesce(sum(total) FILTER (WHERE label = 'LlanuraSol_S4'), 0.0) AS LlanuraSol_S4,
           coalesce(sum(total) FILTER (WHERE label = 'HQuelmen_S2A'), 0.0) AS HQuelmen_S2A,
           coalesce(sum(total) FILTER (WHERE label = 'HQuelmen_S2C'), 0.0) AS HQuelmen_S2C,
           coalesce(sum(total) FILTER (WHERE label = 'HQuelmen_S3'), 0.0) AS HQuelmen_S3
    FROM cells GROUP BY group_id, group_name, month
)
SELECT group_id, group_name, month, false AS is_total, CerroTenue_S1, CerroTenue_S1A, CerroTenue_S1B, CerroTenue_S3,
       LlanuraSol_S4, HQuelmen_S2A, HQuelmen_S2C, HQuelmen_S3
FROM monthly
UNION ALL
SELECT group_id, group_name, CAST(NULL AS DATE), true, sum(CerroTenue_S1), sum(CerroTenue_S1A), sum(CerroTenue_S1B),
       sum(CerroTenue_S3), sum(LlanuraSol_S4), sum(HQuelmen_S2A), sum(HQuelmen_S2C), sum(HQuelmen_S3)
FROM monthly GROUP BY group_id, group_name
