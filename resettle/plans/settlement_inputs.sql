-- Shared inputs of the regulator and invoice extracts for owner NRT and the window
-- 2021-01-01 to 2021-06-01: scoped contracts, active groups, tags, and each format's rows
-- assigned to groups and contracts. Each query's expected-result SQL appends its final SELECT.
WITH
ct AS (
    SELECT DISTINCT owner_code, tender, generator, block, gen_regulator_alias, gen_invoice_alias, gen_grid_alias,
           lower(rtrim(generator)) AS c_gen,
           nullif(lower(rtrim(gen_regulator_alias)), '') AS c_reg,
           nullif(lower(rtrim(gen_invoice_alias)), '') AS c_inv,
           nullif(lower(rtrim(gen_grid_alias)), '') AS c_grid,
           lower(rtrim(block)) AS c_block
    FROM supply_contracts WHERE owner_code = 'NRT'
),
grp AS (SELECT group_id, group_name FROM dist_groups WHERE group_id NOT IN (12, 19, 20)),
grid AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, g.group_id, g.group_name,
           c.gen_regulator_alias, c.gen_invoice_alias, c.gen_grid_alias
    FROM ct c CROSS JOIN grp g
),
spine AS (
    SELECT g.*, CAST(m.month AS DATE) AS month
    FROM grid g CROSS JOIN (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2021-06-01', INTERVAL 1 MONTH)) AS month) m
),
efact_tags AS (
    SELECT DISTINCT t.tag, t.group_id, g.group_name
    FROM group_tags t JOIN grp g ON g.group_id = t.group_id
    WHERE t.owner_code = 'NRT' AND t.tag_kind = 'efact'
),
pnp_tags AS (
    SELECT DISTINCT t.tag, t.group_id, g.group_name
    FROM group_tags t JOIN grp g ON g.group_id = t.group_id
    WHERE t.owner_code = 'NRT' AND t.tag_kind = 'pnp'
),
hdr AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, tg.group_id, tg.group_name, h.*
    FROM efact_headers h
    JOIN efact_tags tg
      ON tg.tag = h.dx || '|' || h.dist_name || '|' || h.gx || '|' || h.supplier_name || '|' || h.contract_code || '|' || h.contract
    JOIN ct c
      ON (contains(lower(rtrim(h.gx)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(h.gx)), c.c_reg)))
     AND contains(lower(rtrim(h.contract)), c.c_block)
    WHERE h.month BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
),
v1 AS (
    SELECT h.owner_code, h.tender, h.generator, h.block, h.group_id, h.group_name, h.header_id, h.month,
           h.dx, h.gx, h.contract_code, h.point, h.contract, l.line_id, l.busbar_name,
           CAST(l.energy AS DOUBLE) AS energy,
           CAST(l.power AS DOUBLE) AS power,
           CAST(l.price_energy AS DOUBLE) AS price_energy,
           CAST(l.price_energy AS DOUBLE) * CAST(f.factor_energy AS DOUBLE) AS price_energy_adj,
           CAST(l.total_energy AS DOUBLE) AS total_energy,
           CAST(l.total_energy AS DOUBLE) * CAST(f.factor_energy AS DOUBLE) AS total_energy_adj,
           CAST(l.price_power AS DOUBLE) AS price_power,
           CAST(l.price_power AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS price_power_adj,
           CAST(l.total_power AS DOUBLE) AS total_power,
           CAST(l.total_power AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS total_power_adj
    FROM hdr h
    JOIN efact_lines l ON l.header_id = h.header_id
    LEFT JOIN month_factors f ON f.month = h.month
),
pnp_scoped AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, tg.group_id, tg.group_name, p.*
    FROM efact_pnp p
    JOIN pnp_tags tg ON tg.tag = p.dx || '|' || p.dist_name || '|' || p.gx || '|' || p.contract_code
    JOIN ct c
      ON (contains(lower(rtrim(p.gx)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(p.gx)), c.c_reg)))
     AND contains(lower(rtrim(p.contract_code)), c.c_block)
    WHERE p.efact_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
      AND lower(rtrim(p.pnp_type)) = 'itd'
),
pnp_rows AS (
    SELECT p.owner_code, p.tender, p.generator, p.block, p.group_id, p.group_name, p.efact_date, p.dx, p.gx,
           p.contract_code, p.point, p.zonal_system, p.national_busbar,
           CAST(p.energy AS DOUBLE) AS energy_kwh,
           CAST(p.power AS DOUBLE) AS power_kw,
           CAST(p.energy_pc AS DOUBLE) AS energy,
           CAST(p.power_pc AS DOUBLE) AS power,
           CAST(p.pe_usd_mwh AS DOUBLE) * CAST(p.usd_rate AS DOUBLE) / 1000.0 AS price_energy,
           CAST(p.pe_usd_mwh AS DOUBLE) * CAST(p.usd_rate AS DOUBLE) / 1000.0 * CAST(f.factor_energy AS DOUBLE) AS price_energy_adj,
           CAST(p.energy_rec_clp AS DOUBLE) AS total_energy,
           CAST(p.energy_rec_clp AS DOUBLE) * CAST(f.factor_energy AS DOUBLE) AS total_energy_adj,
           CAST(p.pp_usd_kw AS DOUBLE) * CAST(p.usd_rate AS DOUBLE) AS price_power,
           CAST(p.pp_usd_kw AS DOUBLE) * CAST(p.usd_rate AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS price_power_adj,
           CAST(p.power_rec_clp AS DOUBLE) AS total_power,
           CAST(p.power_rec_clp AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS total_power_adj
    FROM pnp_scoped p
    LEFT JOIN month_factors f ON f.month = p.efact_date
),
dict_scoped AS (
    SELECT c.owner_code, c.tender, c.generator, c.block, d.efact_id, d.dict_date, d.distributor_id, d.generator_id,
           d.contract_code_id, d.point_id, d.distributor, d.generator AS gen_text, d.contract_code, d.point,
           d.energy, d.power
    FROM efact_dictionary d
    JOIN ct c
      ON (contains(lower(rtrim(d.generator)), c.c_gen) OR (c.c_reg IS NOT NULL AND contains(lower(rtrim(d.generator)), c.c_reg)))
     AND contains(lower(rtrim(d.contract_code)), c.c_block)
    WHERE d.dict_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
),
coded_rows AS (
    SELECT d.owner_code, d.tender, d.generator, d.block, g.group_id, g.group_name, x.efact_id, x.efact_date,
           d.distributor, d.gen_text, d.contract_code, d.point, x.zonal_system_id, x.busbar_id,
           b.busbar_name,
           CAST(d.energy AS DOUBLE) AS energy_kwh,
           CAST(d.power AS DOUBLE) AS power_kw,
           CAST(x.epc AS DOUBLE) AS energy,
           CAST(x.ppc AS DOUBLE) AS power,
           CASE WHEN x.epc > 0 THEN CAST(x.erec_usd AS DOUBLE) * CAST(x.usd_rate AS DOUBLE) / CAST(x.epc AS DOUBLE) ELSE 0.0 END AS price_energy,
           CAST(x.erec_usd AS DOUBLE) * CAST(x.usd_rate AS DOUBLE) / 1000.0 * CAST(f.factor_energy AS DOUBLE) AS price_energy_adj,
           CAST(x.erec_clp AS DOUBLE) AS total_energy,
           CAST(x.erec_clp AS DOUBLE) * CAST(f.factor_energy AS DOUBLE) AS total_energy_adj,
           CAST(x.prec_usd AS DOUBLE) * CAST(x.usd_rate AS DOUBLE) AS price_power,
           CAST(x.prec_usd AS DOUBLE) * CAST(x.usd_rate AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS price_power_adj,
           CAST(x.prec_clp AS DOUBLE) AS total_power,
           CAST(x.prec_clp AS DOUBLE) * CAST(f.factor_power AS DOUBLE) AS total_power_adj
    FROM efact_coded x
    JOIN dict_scoped d
      ON d.efact_id = x.efact_id AND d.dict_date = x.efact_date AND d.distributor_id = x.distributor_id
     AND d.generator_id = x.generator_id AND d.contract_code_id = x.contract_code_id AND d.point_id = x.point_id
    JOIN grp g ON g.group_id = x.group_id
    LEFT JOIN busbars b ON b.busbar_id = x.busbar_id
    LEFT JOIN month_factors f ON f.month = x.efact_date
    WHERE x.efact_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
      AND lower(rtrim(x.pnp_version)) = 'itd'
),
unified AS (
    SELECT owner_code, tender, generator, block, group_id, group_name, 1 AS format, header_id, line_id, month,
           dx, gx, contract_code, point, busbar_name, energy, power, price_energy, price_energy_adj, total_energy,
           total_energy_adj, price_power, price_power_adj, total_power, total_power_adj
    FROM v1
    UNION
    SELECT owner_code, tender, generator, block, group_id, group_name, 2, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
           efact_date, dx, gx, contract_code, point, national_busbar, energy, power, price_energy, price_energy_adj,
           total_energy, total_energy_adj, price_power, price_power_adj, total_power, total_power_adj
    FROM pnp_rows
    UNION
    SELECT owner_code, tender, generator, block, group_id, group_name, 3, CAST(-1 AS BIGINT), busbar_id,
           efact_date, distributor, gen_text, contract_code, point, busbar_name, energy, power, price_energy,
           price_energy_adj, total_energy, total_energy_adj, price_power, price_power_adj, total_power, total_power_adj
    FROM coded_rows
),
low_voltage AS (
    SELECT owner_code, tender, generator, block, group_id, group_name, header_id, month, code, dx, dist_name, gx,
           supplier_name, contract_code, point, contract, CAST(energy_kwh AS DOUBLE) AS energy_kwh,
           CAST(power_kw AS DOUBLE) AS power_kw, system
    FROM hdr
    UNION
    SELECT owner_code, tender, generator, block, group_id, group_name, CAST(NULL AS BIGINT), efact_date, point, dx,
           dist_name, gx, gx, contract_code, point, CAST(NULL AS VARCHAR), CAST(energy AS DOUBLE),
           CAST(power AS DOUBLE), zonal_system
    FROM pnp_scoped
),
concept_classes AS (SELECT DISTINCT lower(rtrim(concept)) AS concept_key, concept_class FROM concepts),
issued AS (
    SELECT DISTINCT c.owner_code, c.tender, c.generator, c.block, g.group_id, g.group_name, i.line_num, i.period,
           i.accrual_month, i.contract_name, i.concept, k.concept_class, i.memo, i.loaded_at, i.doc_type, i.folio,
           i.company, i.buyer, i.buyer_name, i.busbar,
           CASE WHEN k.concept_class = 'Energía' THEN CAST(i.quantity AS DOUBLE) END AS energy,
           CASE WHEN k.concept_class = 'Energía' THEN CAST(i.amount AS DOUBLE) END AS energy_amount,
           CASE WHEN k.concept_class = 'Potencia' THEN CAST(i.quantity AS DOUBLE) END AS power,
           CASE WHEN k.concept_class = 'Potencia' THEN CAST(i.amount AS DOUBLE) END AS power_amount,
           CAST(i.price AS DOUBLE) AS price
    FROM invoices i
    JOIN concept_classes k ON k.concept_key = lower(rtrim(i.concept))
    JOIN grp g ON g.group_id = i.group_id
    JOIN ct c
      ON (contains(lower(rtrim(i.company)), c.c_gen) OR (c.c_inv IS NOT NULL AND contains(lower(rtrim(i.company)), c.c_inv)))
     AND lower(rtrim(i.block)) = c.c_block
    WHERE i.owner_code = 'NRT' AND i.folio IS NOT NULL
      AND i.accrual_month BETWEEN DATE '2021-01-01' AND DATE '2021-06-01'
      AND k.concept_class IN ('Energía', 'Potencia')
),
issued_monthly AS (
    SELECT owner_code, tender, generator, block, group_id, accrual_month AS month,
           sum(coalesce(energy, 0)) AS billed_energy_kwh, sum(coalesce(energy_amount, 0)) AS billed_energy_amount,
           sum(coalesce(power, 0)) AS billed_power_kw, sum(coalesce(power_amount, 0)) AS billed_power_amount,
           count(*) AS issued_rows
    FROM issued GROUP BY ALL
),
definitive_monthly AS (
    SELECT owner_code, tender, generator, block, group_id, month,
           sum(coalesce(energy, 0)) AS definitive_energy_kwh, sum(coalesce(total_energy_adj, 0)) AS definitive_energy_amount,
           sum(coalesce(power, 0)) AS definitive_power_kw, sum(coalesce(total_power_adj, 0)) AS definitive_power_amount,
           count(*) AS definitive_rows
    FROM unified GROUP BY ALL
),
measures AS (
    SELECT s.owner_code, s.tender, s.generator, s.block, s.group_id, s.group_name, s.gen_grid_alias, s.month,
           coalesce(i.billed_energy_kwh, 0.0) AS billed_energy_kwh,
           coalesce(i.billed_energy_amount, 0.0) AS billed_energy_amount,
           coalesce(i.billed_power_kw, 0.0) AS billed_power_kw,
           coalesce(i.billed_power_amount, 0.0) AS billed_power_amount,
           coalesce(d.definitive_energy_kwh, 0.0) AS definitive_energy_kwh,
           coalesce(d.definitive_energy_amount, 0.0) AS definitive_energy_amount,
           coalesce(d.definitive_power_kw, 0.0) AS definitive_power_kw,
           coalesce(d.definitive_power_amount, 0.0) AS definitive_power_amount,
           coalesce(i.issued_rows, 0) AS issued_rows,
           coalesce(d.definitive_rows, 0) AS definitive_rows
    FROM spine s
    LEFT JOIN issued_monthly i USING (owner_code, tender, generator, block, group_id, month)
    LEFT JOIN definitive_monthly d USING (owner_code, tender, generator, block, group_id, month)
),
resettled AS (
    SELECT *,
           CASE WHEN issued_rows > 0 THEN 'FACT_EMITIDA' ELSE 'SIN_DATA' END AS billed_source,
           CASE WHEN definitive_rows > 0 THEN 'EFACT_CNE' ELSE 'SIN_DATA' END AS definitive_source,
           CASE WHEN issued_rows > 0 THEN billed_energy_amount + billed_power_amount ELSE 0.0 END AS billed,
           CASE WHEN definitive_rows > 0 THEN definitive_energy_amount + definitive_power_amount ELSE 0.0 END AS definitive
    FROM measures
),
interest_base AS (
    SELECT *, definitive - billed AS difference,
           CAST(last_day(month + INTERVAL 1 MONTH) AS DATE) AS due_date,
           DATE '2022-06-30' AS pay_date
    FROM resettled
),
with_interest AS (
    SELECT *,
           CAST(greatest(date_diff('day', due_date, pay_date), 0) AS INTEGER) AS days,
           (0.06 * greatest(date_diff('day', greatest(due_date, DATE '2019-01-01'), least(pay_date, DATE '2021-07-01')), 0)
            + 0.072 * greatest(date_diff('day', greatest(due_date, DATE '2021-07-01'), least(pay_date, DATE '2030-01-01')), 0)
           ) / 360.0 AS rate
    FROM interest_base
),
settled AS (
    SELECT *, difference * rate AS interest, difference + difference * rate AS total FROM with_interest
)
