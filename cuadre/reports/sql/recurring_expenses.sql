-- Rents and subscriptions: the same charge in three or more months running.
WITH charges AS (
    SELECT libro_id, lower(nota) AS nota, importe_soles, first_day,
           year(fecha) * 12 + month(fecha) - dense_rank()
               OVER (PARTITION BY libro_id, lower(nota), importe_soles ORDER BY first_day) AS run
    FROM {{exact_ledger}}
    WHERE ingreso_gasto = 'Gastos' AND fecha IS NOT NULL AND nota IS NOT NULL AND importe_soles > 0
)
SELECT libro_id, nota, importe_soles, min(first_day) AS first_month, max(first_day) AS last_month,
       count(DISTINCT first_day) AS n_months, count(*) AS n_rows,
       date_diff('month', last_month, max(latest)) <= 1 AS is_active
FROM charges JOIN (SELECT libro_id, max(fecha) AS latest FROM historico GROUP BY ALL) USING (libro_id)
GROUP BY libro_id, nota, importe_soles, run HAVING n_months >= 3
