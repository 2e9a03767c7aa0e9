-- Simple interest on each monthly re-settlement.
SELECT owner_code, tender, generator, block, group_id, month, difference, due_date, pay_date, days, rate,
       interest, total
FROM settled
