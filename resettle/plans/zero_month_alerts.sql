-- Pairs with window months whose definitive amount is zero.
SELECT owner_code, tender, generator, block, group_id, count(*) FILTER (WHERE definitive = 0) AS zero_months,
       CAST(6 AS BIGINT) AS window_months
FROM resettled GROUP BY owner_code, tender, generator, block, group_id
HAVING count(*) FILTER (WHERE definitive = 0) > 0
