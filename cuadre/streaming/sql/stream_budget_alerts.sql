-- Alerts for the budgets that are 80% and 100% used, raised as ledger rows arrive.
WITH running AS (
    SELECT libro_id, fecha, date_trunc('month', fecha)::DATE AS first_day, upper(categoria) AS categoria,
           sum(importe_soles::DECIMAL(30, 9))
               OVER (PARTITION BY libro_id, first_day, upper(categoria) ORDER BY fecha) AS spent
    FROM historico WHERE ingreso_gasto = 'Gastos' AND importe_soles > 0
)
SELECT libro_id, year(first_day) AS anio, month(first_day) AS mes, categoria, threshold, largest AS presupuesto,
       min(fecha) AS crossed_on, arg_min(spent, fecha)::DOUBLE AS spent_then
FROM running
JOIN (SELECT *, unnest([80, 100]) AS threshold FROM {{monthly_budgets}}) USING (libro_id, first_day, categoria)
WHERE largest > 0 AND spent * 100 >= largest::DECIMAL(24, 9) * threshold
GROUP BY ALL
