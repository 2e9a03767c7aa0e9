-- Amount invoiced per pair, document and article code (energy and power sales).
SELECT c.owner_code, c.tender, c.generator, c.block, g.group_id, g.group_name, i.company, i.accrual_month,
       i.contract_name, i.loaded_at, i.doc_type, CAST(-1 AS BIGINT) AS ledger_account, i.article_code, i.folio,
       CAST(sum(i.amount) AS DOUBLE) AS amount_clp
FROM invoices i
JOIN grp g ON g.group_id = i.group_id
JOIN ct c
  ON (contains(lower(rtrim(i.company)), c.c_gen) OR (c.c_grid IS NOT NULL AND contains(lower(rtrim(i.company)), c.c_grid)))
 AND lower(rtrim(i.block)) = c.c_block
WHERE i.owner_code = 'NRT' AND i.accrual_month BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
  AND i.article_code IN ('VENTA PPA ENERGIA', 'VENTA PPA POTENCIA')
GROUP BY ALL
