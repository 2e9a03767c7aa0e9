-- The owner's contracts with the window.
SELECT owner_code, tender, generator, block, gen_regulator_alias, gen_invoice_alias, gen_grid_alias,
       DATE '2021-01-01' AS window_from, DATE '2021-06-01' AS window_to
FROM ct
