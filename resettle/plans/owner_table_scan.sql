-- Every stored invoice row of owner SUR.
SELECT line_num, owner_code, period, accrual_month, loaded_at, folio, doc_type, contract_name, concept, memo, seller,
       buyer, block, company, buyer_name, tender, busbar, article_code, group_id,
       CAST(quantity AS DOUBLE) AS quantity, CAST(price AS DOUBLE) AS price, CAST(amount AS DOUBLE) AS amount
FROM invoices WHERE owner_code = 'SUR'
