-- Invoice lines stored more than once, with whether all copies are identical.
WITH copies AS (
    SELECT line_num, count(*) AS copies, count(DISTINCT i) AS variants,
           min(i) AS lo
    FROM invoices i GROUP BY line_num HAVING count(*) > 1
)
SELECT line_num, copies, variants = 1 AS identical, lo.owner_code AS owner_code, lo.folio AS folio,
       CAST(lo.amount AS DOUBLE) AS amount
FROM copies
