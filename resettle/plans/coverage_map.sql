-- 0/1 presence of issued and definitive data per pair and month.
SELECT owner_code, tender, generator, block, group_id, month,
       CAST(issued_rows > 0 AS INTEGER) AS issued, CAST(definitive_rows > 0 AS INTEGER) AS definitive
FROM measures
