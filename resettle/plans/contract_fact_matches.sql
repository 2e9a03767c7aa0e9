-- Contracts each distinct generator and block text of each source counts for.
WITH c AS (
    SELECT DISTINCT owner_code, tender, generator, block,
           lower(rtrim(generator)) AS c_gen,
           nullif(lower(rtrim(gen_regulator_alias)), '') AS c_reg,
           nullif(lower(rtrim(gen_invoice_alias)), '') AS c_inv,
           lower(rtrim(block)) AS c_block
    FROM supply_contracts
), texts AS (
    SELECT 'headers' AS source, gx AS name_text, contract AS block_text, count(*) AS rows FROM efact_headers GROUP BY ALL
    UNION ALL SELECT 'pnp', gx, contract_code, count(*) FROM efact_pnp GROUP BY ALL
    UNION ALL SELECT 'coded', generator, contract_code, count(*) FROM efact_dictionary GROUP BY ALL
), reg AS (
    SELECT t.source, t.name_text, t.block_text, c.owner_code, c.tender, c.generator, c.block, t.rows
    FROM texts t JOIN c
      ON (contains(lower(rtrim(t.name_text)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(t.name_text)), c.c_reg)))
     AND contains(lower(rtrim(t.block_text)), c.c_block)
), inv AS (
    SELECT 'invoices' AS source, i.company AS name_text, i.block AS block_text, c.owner_code, c.tender, c.generator,
           c.block, i.rows
    FROM (SELECT owner_code, company, block, count(*) AS rows FROM invoices GROUP BY ALL) i
    JOIN c ON c.owner_code = i.owner_code
     AND (contains(lower(rtrim(i.company)), c.c_gen) OR (c.c_inv IS NOT NULL AND contains(lower(rtrim(i.company)), c.c_inv)))
     AND lower(rtrim(i.block)) = c.c_block
), m AS (SELECT * FROM reg UNION ALL SELECT * FROM inv)
SELECT *, count(*) OVER (PARTITION BY source, name_text, block_text) AS contracts_matched FROM m
