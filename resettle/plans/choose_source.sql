-- Source feeding each side of the statement per pair and month.
SELECT owner_code, tender, generator, block, group_id, month, billed_source, definitive_source FROM resettled
