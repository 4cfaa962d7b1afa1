-- Running spending and share of budget used, accumulated per month number.
WITH days AS (
    SELECT expense.libro_id, expense.fecha, expense.categoria, budget.presupuesto, sum(soles) AS soles
    FROM {{exact_ledger}} expense
    JOIN presupuesto budget
      ON budget.libro_id = expense.libro_id AND upper(budget.categoria) = upper(expense.categoria)
     AND try_cast(regexp_extract(year_text, '^ *(\d+) *$', 1) AS BIGINT) = year(expense.fecha)
     AND try_cast(regexp_extract(month_text, '^ *(\d+) *$', 1) AS BIGINT) = month(expense.fecha)
    WHERE ingreso_gasto = 'Gastos'
    GROUP BY ALL
), running AS (
    SELECT *, sum(soles) OVER (PARTITION BY libro_id, categoria, month(fecha) ORDER BY fecha) AS spent,
           ((spent * 1_000_000_000)::HUGEINT * 1_000_000
            // nullif(presupuesto::DECIMAL(26, 9) * 1_000_000_000, 0)::HUGEINT)::BIGINT * 0.000001 AS used
    FROM days
)
SELECT libro_id, fecha, categoria, spent::DOUBLE AS gasto_acumulado_mes, presupuesto,
       round(used, 3)::DOUBLE AS porc_consumido,
       regexp_replace(round(used * 100, 2)::VARCHAR, '\.?0+$', '') || '%' AS porc_consumido_str
FROM running
