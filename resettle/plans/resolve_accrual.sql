-- Invoice lines with the group of their contract name and the accrual month of their memo.
SELECT i.* EXCLUDE (group_id, accrual_month), n.group_id, m.month AS accrual_month
FROM invoices i
LEFT JOIN (SELECT DISTINCT text, group_id FROM text_mappings WHERE text_kind = 'contract_name') n ON n.text = i.contract_name
LEFT JOIN (SELECT DISTINCT text, month FROM text_mappings WHERE text_kind = 'memo') m ON m.text = i.memo
