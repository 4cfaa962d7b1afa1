-- Per book, the number of ledger rows with each kind of defect.
SELECT libro_id, count(*) AS n_rows,
       count(*) FILTER (fecha IS NULL) AS n_undated,
       count(*) FILTER (importe_soles IS NULL) AS n_no_amount,
       count(*) FILTER (importe_soles < 0) AS n_negative,
       count(*) FILTER (categoria IS NULL OR categoria = '') AS n_no_category,
       count(*) FILTER (ingreso_gasto IS NULL OR ingreso_gasto NOT IN ('Ingreso', 'Gastos')) AS n_other_direction,
       count(*) FILTER (trim(lower(cuenta), ' ') IN ('personal', 'kilometraje')) AS n_misrouted,
       count(*) FILTER (tipo_cambio IS NULL AND moneda_cambio <> 'PEN') AS n_no_rate,
       count(*) - count(DISTINCT historico) AS n_repeats
FROM historico GROUP BY libro_id
