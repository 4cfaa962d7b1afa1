-- Expenses far above what the book usually pays in their category.
WITH expenses AS (
    SELECT libro_id, fecha, categoria, nota, importe_soles, importe_soles::DECIMAL(30, 9)::DECIMAL(32, 11) AS soles,
           median(soles) OVER (PARTITION BY libro_id, categoria) AS middle,
           count(*) OVER (PARTITION BY libro_id, categoria) AS n
    FROM historico WHERE ingreso_gasto = 'Gastos' AND categoria IS NOT NULL AND importe_soles > 0
), spread AS (
    SELECT *, median(abs(soles - middle)) OVER (PARTITION BY libro_id, categoria) AS typical FROM expenses
)
SELECT libro_id, fecha, categoria, nota, importe_soles, middle::DOUBLE AS median_soles, typical::DOUBLE AS mad_soles,
       (soles - middle) / typical AS score
FROM spread WHERE n >= 20 AND typical > 0 AND soles - middle > 10 * typical
