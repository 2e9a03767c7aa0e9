-- Issued lines of all months, with the group of their contract name and the accrual month of their memo.
SELECT DISTINCT c.owner_code, c.tender, c.generator, c.block, g.group_id, g.group_name, i.line_num, i.period,
       m.month AS accrual_month, i.contract_name, i.concept, k.concept_class, i.memo, i.loaded_at, i.doc_type, i.folio,
       i.company, i.buyer, i.buyer_name, i.busbar,
       CASE WHEN k.concept_class = 'Energía' THEN CAST(i.quantity AS DOUBLE) END AS energy,
       CASE WHEN k.concept_class = 'Energía' THEN CAST(i.amount AS DOUBLE) END AS energy_amount,
       CASE WHEN k.concept_class = 'Potencia' THEN CAST(i.quantity AS DOUBLE) END AS power,
       CASE WHEN k.concept_class = 'Potencia' THEN CAST(i.amount AS DOUBLE) END AS power_amount,
       CAST(i.price AS DOUBLE) AS price
FROM invoices i
JOIN text_mappings n ON n.text_kind = 'contract_name' AND n.text = i.contract_name
JOIN grp g ON g.group_id = n.group_id
LEFT JOIN text_mappings m ON m.text_kind = 'memo' AND m.text = i.memo
JOIN concepts k ON lower(rtrim(k.concept)) = lower(rtrim(i.concept)) AND k.concept_class IN ('Energía', 'Potencia')
JOIN ct c
  ON (contains(lower(rtrim(i.company)), c.c_gen) OR (c.c_inv IS NOT NULL AND contains(lower(rtrim(i.company)), c.c_inv)))
 AND lower(rtrim(i.block)) = c.c_block
WHERE i.owner_code = 'NRT'
