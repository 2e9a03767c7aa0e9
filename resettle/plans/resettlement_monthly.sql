-- Definitive minus billed per pair and month.
SELECT owner_code, tender, generator, block, group_id, month, billed_source, billed, definitive_source,
       definitive, definitive - billed AS difference
FROM resettled
