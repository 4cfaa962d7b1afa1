-- Budgets and spending reconciled both ways, with the variance for the year so far.
WITH months AS (
    SELECT libro_id, first_day, categoria, largest, coalesce(largest::DECIMAL(30, 9), 0) AS planned,
           coalesce(soles, 0) AS paid
    FROM {{monthly_budgets}} FULL JOIN {{monthly_spending}} USING (libro_id, first_day, categoria)
)
SELECT libro_id, year(first_day) AS anio, month(first_day) AS mes, categoria, largest AS presupuesto,
       paid::DOUBLE AS spent,
       CASE WHEN largest IS NULL THEN 'unbudgeted' WHEN paid > planned THEN 'over' ELSE 'within' END AS status,
       (sum(planned) OVER to_date)::DOUBLE AS budget_ytd, (sum(paid) OVER to_date)::DOUBLE AS spent_ytd,
       (sum(planned - paid) OVER to_date)::DOUBLE AS variance_ytd
FROM months
WINDOW to_date AS (PARTITION BY libro_id, categoria, year(first_day) ORDER BY first_day)
