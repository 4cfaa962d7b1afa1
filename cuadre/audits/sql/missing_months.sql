-- Stretches of months that a book never uploaded.
WITH steps AS (
    SELECT libro_id, lag(fecha) OVER (PARTITION BY libro_id ORDER BY fecha) AS last_date_before,
           fecha AS first_date_after
    FROM {{stored_entries}} WHERE fecha IS NOT NULL
)
SELECT libro_id, last_day(last_date_before) + 1 AS first_missing,
       (date_trunc('month', first_date_after) - INTERVAL 1 MONTH)::DATE AS last_missing,
       date_diff('month', last_date_before, first_date_after) - 1 AS n_months, last_date_before, first_date_after
FROM steps WHERE n_months > 0
