-- Create and fill the four tables, then query them by name for totals per year.
SELECT tabla, year(fecha) AS anio, count(*) AS n_rows, count(DISTINCT libro_id) AS n_books,
       min(fecha) AS first_date, max(fecha) AS last_date, coalesce(sum(amount::DECIMAL(30, 9)), 0)::DOUBLE AS total
FROM (
    SELECT tabla, libro_id, fecha, importe_soles AS amount FROM {{stored_entries}}
    UNION ALL SELECT 'presupuesto', libro_id, fecha, presupuesto FROM presupuesto
)
GROUP BY ALL
