-- Format-1 definitive sums per pair and month, as the stream leaves them once every header has arrived.
SELECT owner_code, tender, generator, block, group_id, month,
       sum(coalesce(energy, 0)) AS energy, sum(coalesce(total_energy_adj, 0)) AS energy_amount,
       sum(coalesce(power, 0)) AS power, sum(coalesce(total_power_adj, 0)) AS power_amount, count(*) AS lines
FROM v1 GROUP BY ALL
