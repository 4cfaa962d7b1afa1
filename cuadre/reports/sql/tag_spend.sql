-- Money spent on and received from each tagged person, trip, project or property.
WITH totals AS (
    SELECT libro_id, clave, valor, count(*) AS n_rows,
           coalesce(sum(soles) FILTER (ingreso_gasto = 'Gastos'), 0)::DOUBLE AS spent,
           coalesce(sum(soles) FILTER (ingreso_gasto = 'Ingreso'), 0)::DOUBLE AS received,
           min(fecha) AS first_date, max(fecha) AS last_date
    FROM {{exact_ledger}} WHERE clave IS NOT NULL AND valor IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY libro_id, clave ORDER BY spent DESC) AS place FROM totals
