-- Format-1 amounts of every owner and month: current issues, and what superseded ones add.
WITH contracts AS (
    SELECT DISTINCT owner_code, tender, generator, block, lower(rtrim(generator)) AS gen,
           nullif(lower(rtrim(gen_regulator_alias)), '') AS alias, lower(rtrim(block)) AS block_key
    FROM supply_contracts
),
tags AS (
    SELECT DISTINCT t.owner_code, t.tag, t.group_id FROM group_tags t JOIN dist_groups g USING (group_id)
    WHERE t.tag_kind = 'efact' AND t.group_id NOT IN (12, 19, 20)
),
issues AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, t.group_id, h.month, h.header_id, h.created_at,
           row(h.dx, h.dist_name, h.gx, h.supplier_name, h.contract_code, h.point, h.contract) AS statement,
           sum(coalesce(CAST(l.total_energy AS DOUBLE) * CAST(f.factor_energy AS DOUBLE), 0)
               + coalesce(CAST(l.total_power AS DOUBLE) * CAST(f.factor_power AS DOUBLE), 0)) AS amount
    FROM efact_headers h
    JOIN tags t ON t.tag = h.dx || '|' || h.dist_name || '|' || h.gx || '|' || h.supplier_name || '|' || h.contract_code || '|' || h.contract
    JOIN contracts c ON c.owner_code = t.owner_code AND contains(lower(rtrim(h.contract)), c.block_key)
         AND (contains(lower(rtrim(h.gx)), c.gen) OR (c.alias IS NOT NULL AND contains(lower(rtrim(h.gx)), c.alias)))
    JOIN efact_lines l ON l.header_id = h.header_id
    LEFT JOIN month_factors f ON f.month = h.month
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner_code, tender, generator, block, group_id, month, statement
                                 ORDER BY created_at DESC, header_id DESC) AS place
    FROM issues
)
SELECT owner_code, tender, generator, block, group_id, month, count(*) FILTER (place = 1) AS statements,
       count(*) FILTER (place > 1) AS superseded, sum(amount) FILTER (place = 1) AS current_amount,
       coalesce(sum(amount) FILTER (place > 1), 0) AS overcount
FROM ranked GROUP BY ALL
