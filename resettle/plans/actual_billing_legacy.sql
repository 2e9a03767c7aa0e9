-- Accounting entries of all months per pair, document and ledger account.
SELECT c.owner_code, c.tender, c.generator, c.block, g.group_id, g.group_name, l.company, l.accrual_month,
       l.customer_name AS client_name, l.posted_on AS posting_date, l.folio_prefix, l.account AS ledger_account,
       l.article_code, l.folio, CAST(sum(l.total_doc) AS DOUBLE) AS amount_clp
FROM ledger l
JOIN grp g ON g.group_id = l.group_id
JOIN ct c
  ON (contains(lower(rtrim(l.company)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(l.company)), c.c_reg)))
 AND lower(rtrim(l.block)) = c.c_block
WHERE l.owner_code = 'NRT'
GROUP BY ALL
