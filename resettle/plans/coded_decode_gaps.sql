-- Third-format keys the dictionary cannot decode, or with unknown busbar ids.
WITH per_key AS (
    SELECT x.efact_id, x.efact_date, x.distributor_id, x.generator_id, x.contract_code_id, x.point_id,
           count(*) AS rows, count(*) FILTER (WHERE b.busbar_id IS NULL) AS unknown_busbar_rows
    FROM efact_coded x LEFT JOIN busbars b ON b.busbar_id = x.busbar_id
    GROUP BY ALL
), k AS (
    SELECT p.*, NOT EXISTS (
        SELECT 1 FROM efact_dictionary d
        WHERE d.efact_id = p.efact_id AND d.dict_date = p.efact_date AND d.distributor_id = p.distributor_id
          AND d.generator_id = p.generator_id AND d.contract_code_id = p.contract_code_id AND d.point_id = p.point_id
    ) AS undecoded
    FROM per_key p
)
SELECT efact_id, efact_date, distributor_id, generator_id, contract_code_id, point_id, undecoded, rows,
       CAST(unknown_busbar_rows AS BIGINT) AS unknown_busbar_rows
FROM k WHERE undecoded OR unknown_busbar_rows > 0
