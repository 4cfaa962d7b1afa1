-- Monthly income and spending, and the savings rate over twelve months.
WITH months AS (
    SELECT libro_id, first_day,
           coalesce(sum(soles) FILTER (ingreso_gasto = 'Ingreso' AND categoria <> 'Cuotas de terceros'), 0) AS earned,
           coalesce(sum(soles) FILTER (ingreso_gasto = 'Gastos'), 0) AS paid
    FROM {{exact_ledger}} WHERE fecha IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT now.*, past.earned AS past_earned, past.paid AS past_paid,
           date_diff('month', past.first_day, now.first_day) AS age
    FROM months now JOIN months past USING (libro_id)
)
SELECT libro_id, first_day AS fecha, earned::DOUBLE AS income, paid::DOUBLE AS spent,
       count(*) FILTER (age < 12) AS months_present,
       sum(past_earned - past_paid) FILTER (age < 12)
           / nullif(greatest(sum(past_earned) FILTER (age < 12), 0), 0) AS savings_rate,
       (max(past_paid) FILTER (age = 12))::DOUBLE AS spent_year_before
FROM pairs WHERE age BETWEEN 0 AND 12 GROUP BY ALL
