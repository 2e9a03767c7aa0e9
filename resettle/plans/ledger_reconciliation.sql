-- Issued documents beside their ledger entries.
WITH lines AS (
    SELECT owner_code, folio, count(*) AS lines, sum(amount) AS invoiced
    FROM (SELECT DISTINCT owner_code, folio, line_num, amount FROM invoices WHERE folio IS NOT NULL) GROUP BY ALL
),
entries AS (
    SELECT owner_code, folio, count(*) AS entries, coalesce(sum(total_doc), 0) AS posted
    FROM ledger WHERE folio IS NOT NULL GROUP BY ALL
),
both_sides AS (
    SELECT owner_code, folio, coalesce(lines, 0) AS lines, coalesce(entries, 0) AS entries,
           coalesce(invoiced, 0) AS invoiced, coalesce(posted, 0) AS posted
    FROM lines FULL JOIN entries USING (owner_code, folio)
)
SELECT owner_code, folio, lines, entries, CAST(invoiced AS DOUBLE) AS invoiced, CAST(posted AS DOUBLE) AS posted,
       CAST(posted - invoiced AS DOUBLE) AS difference,
       CASE WHEN entries = 0 THEN 'not_posted' WHEN lines = 0 THEN 'no_invoice'
            WHEN abs(posted - invoiced) <= entries THEN 'balanced' ELSE 'different' END AS status
FROM both_sides
