-- Invoice lines without an accrual month or a usable group, after looking both up.
WITH usable AS (SELECT DISTINCT group_id AS id FROM dist_groups),
memos AS (
    SELECT lower(rtrim(text)) AS memo_key, min(month) AS memo_month FROM text_mappings
    WHERE text_kind = 'memo' GROUP BY ALL HAVING count(DISTINCT month) = 1
),
names AS (
    SELECT lower(rtrim(text)) AS name_key, min(group_id) AS name_group FROM text_mappings
    WHERE text_kind = 'contract_name' AND group_id IN (SELECT id FROM usable) GROUP BY ALL HAVING count(DISTINCT group_id) = 1
),
gaps AS (
    SELECT i.*, u.id FROM invoices i LEFT JOIN usable u ON u.id = i.group_id WHERE i.accrual_month IS NULL OR u.id IS NULL
)
SELECT DISTINCT line_num, owner_code, coalesce(accrual_month, memo_month) AS accrual_month, coalesce(id, name_group) AS group_id,
       accrual_month IS NULL AND memo_month IS NOT NULL AS month_filled, id IS NULL AND name_group IS NOT NULL AS group_filled,
       coalesce(accrual_month, memo_month) IS NOT NULL AND coalesce(id, name_group) IS NOT NULL AS complete,
       CAST(amount AS DOUBLE) AS amount
FROM gaps
LEFT JOIN memos ON memo_key = lower(rtrim(memo))
LEFT JOIN names ON name_key = lower(rtrim(contract_name))
