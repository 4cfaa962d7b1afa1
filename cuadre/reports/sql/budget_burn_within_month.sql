-- Budget use day by day within each calendar month, with a projection.
WITH days AS (
    SELECT libro_id, first_day, fecha, upper(categoria) AS categoria, sum(soles) AS soles
    FROM {{exact_ledger}} WHERE ingreso_gasto = 'Gastos' AND soles IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, sum(soles) OVER (PARTITION BY libro_id, first_day, categoria ORDER BY fecha) AS spent
    FROM days JOIN {{monthly_budgets}} USING (libro_id, first_day, categoria)
)
SELECT libro_id, fecha, categoria, soles::DOUBLE AS gasto_dia, spent::DOUBLE AS gasto_acumulado_mes,
       largest AS presupuesto,
       round((spent / nullif(largest, 0))::DECIMAL(30, 9), 3)::DOUBLE AS porc_consumido,
       spent::DOUBLE * day(last_day(fecha)) / day(fecha) AS projected
FROM running
