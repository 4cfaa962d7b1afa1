-- Expenses that were probably typed more than once.
WITH expenses AS (
    SELECT libro_id, cuenta, lower(nota) AS nota, importe_soles, fecha,
           fecha - lag(fecha) OVER (PARTITION BY libro_id, cuenta, lower(nota), importe_soles ORDER BY fecha) AS gap
    FROM historico WHERE ingreso_gasto = 'Gastos' AND fecha IS NOT NULL AND nota IS NOT NULL AND importe_soles > 0
), chained AS (
    SELECT *, sum(if(gap <= 3, 0, 1)) OVER (PARTITION BY libro_id, cuenta, nota, importe_soles ORDER BY fecha) AS chain
    FROM expenses
)
SELECT libro_id, cuenta, nota, importe_soles, min(fecha) AS first_date, max(fecha) AS last_date, count(*) AS n_rows,
       importe_soles * (n_rows - 1) AS excess_soles
FROM chained GROUP BY libro_id, cuenta, nota, importe_soles, chain HAVING n_rows > 1
