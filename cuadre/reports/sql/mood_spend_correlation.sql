-- How each book's daily spending goes with the mood diary.
WITH moods AS (
    SELECT libro_id, fecha, round(avg(if(ingreso_gasto = 'Ingreso', 1, -1) * importe_soles::DECIMAL(24, 9)), 12) AS mood
    FROM emocional WHERE fecha IS NOT NULL AND importe_soles IS NOT NULL AND ingreso_gasto IN ('Ingreso', 'Gastos')
    GROUP BY ALL
), days AS (
    SELECT libro_id, fecha, mood, coalesce(sum(soles) FILTER (ingreso_gasto = 'Gastos'), 0)::DOUBLE AS spent
    FROM moods LEFT JOIN {{exact_ledger}} USING (libro_id, fecha) GROUP BY ALL
)
SELECT libro_id, count(*) AS n_days, avg(spent) FILTER (mood > 0) AS spend_good_days,
       avg(spent) FILTER (mood < 0) AS spend_bad_days,
       if(count(*) >= 3 AND count(DISTINCT mood) > 1 AND count(DISTINCT spent) > 1, corr(mood, spent),
           NULL) AS correlation
FROM days GROUP BY ALL
