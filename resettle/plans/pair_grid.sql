-- Every active group with every contract of the owner.
SELECT owner_code, tender, generator, block, group_id, group_name, gen_regulator_alias, gen_invoice_alias, gen_grid_alias
FROM grid
