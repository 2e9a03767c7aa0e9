-- Statement tags that resolve to no existing group for owner NRT.
WITH facts AS (
    SELECT 'efact' AS tag_kind,
           dx || '|' || dist_name || '|' || gx || '|' || supplier_name || '|' || contract_code || '|' || contract AS tag,
           month
    FROM efact_headers
    UNION ALL
    SELECT 'pnp', dx || '|' || dist_name || '|' || gx || '|' || contract_code, efact_date FROM efact_pnp
), resolved AS (
    SELECT DISTINCT t.tag_kind, t.tag FROM group_tags t JOIN dist_groups g ON g.group_id = t.group_id
    WHERE t.owner_code = 'NRT'
)
SELECT f.tag_kind, f.tag, count(*) AS rows, min(f.month) AS first_month, max(f.month) AS last_month
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.tag_kind = f.tag_kind AND r.tag = f.tag)
GROUP BY f.tag_kind, f.tag
