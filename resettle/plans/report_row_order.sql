-- Rows of both report sections, numbered within each pair.
, listed AS (
    SELECT owner_code, tender, generator, block, group_id, 'EFACT_CNE' AS section, month AS sort_date,
           contract_code AS sort_name, point AS sort_point, busbar_name AS sort_busbar
    FROM unified
    UNION ALL
    SELECT owner_code, tender, generator, block, group_id, 'FACT_EMITIDA', period, contract_name, NULL, busbar FROM issued
)
SELECT owner_code, tender, generator, block, group_id, section,
       row_number() OVER (PARTITION BY owner_code, tender, generator, block, group_id, section
                          ORDER BY sort_date NULLS FIRST, sort_name NULLS FIRST, sort_point NULLS FIRST, sort_busbar NULLS FIRST) AS position,
       sort_date, sort_name, sort_point, sort_busbar
FROM listed
