-- Each book's goal budget against its net income.
WITH items AS (
    SELECT libro_id, indispensable, recurrente IS TRUE AS recurs, coalesce(importe_real, importe) AS price,
           try_cast(regexp_extract(frecuencia_anual, '^ *(\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 6)) AS frequency
    FROM {{read_goal_sheets}}
), costs AS (
    SELECT libro_id, count(*) FILTER (price IS NULL OR (recurs AND frequency IS NULL)) AS n_unpriced,
           coalesce(sum(price) FILTER (NOT recurs), 0)::DOUBLE AS one_off_cost,
           coalesce(sum(price) FILTER (NOT recurs AND indispensable), 0)::DOUBLE AS essential_one_off,
           coalesce(sum(price * frequency) FILTER (recurs), 0) / 12 AS monthly_cost
    FROM items GROUP BY ALL
), earnings AS (
    SELECT libro_id, first(ingreso_neto_promedio ORDER BY anio DESC) AS monthly_income
    FROM {{income_summary}} WHERE anio IS NOT NULL GROUP BY ALL
)
SELECT *,
       if(round(monthly_income - monthly_cost, 9) > 0, one_off_cost / (monthly_income - monthly_cost),
           NULL) AS months_to_save
FROM costs LEFT JOIN earnings USING (libro_id)
