-- Report file names and sheet names per pair.
, labels AS (
    SELECT owner_code, tender, generator, block,
           CASE WHEN count(*) OVER (PARTITION BY coalesce(gen_grid_alias, generator) || '_' || block) > 1
                THEN coalesce(gen_grid_alias, generator) || '_' || block || '_' || tender ELSE coalesce(gen_grid_alias, generator) || '_' || block END AS sheet_name
    FROM ct
)
SELECT g.owner_code, g.tender, g.generator, g.block, g.group_id,
       g.tender || ' ' || g.generator || ' ' || g.block || ' ' || CAST(g.group_id AS VARCHAR) || '-' || g.group_name || '.xlsx' AS pair_file,
       CAST(g.group_id AS VARCHAR) || '-' || g.group_name || '.xlsx' AS group_file,
       l.sheet_name
FROM grid g JOIN labels l USING (owner_code, tender, generator, block)
