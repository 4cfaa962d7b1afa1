-- The five categories that cost each book the most hours of work per year.
WITH categories AS (
    SELECT libro_id, anio, categoria, sum(costo_en_horas::DECIMAL(30, 9)) AS worked,
           sum(importe::DECIMAL(30, 9))::DOUBLE AS spent, count(*) AS n_rows
    FROM {{cost_in_hours}}
    WHERE fecha IS NOT NULL AND categoria IS NOT NULL AND costo_en_horas IS NOT NULL
    GROUP BY ALL
)
SELECT libro_id, anio,
       (row_number() OVER (PARTITION BY libro_id, anio ORDER BY worked DESC, categoria))::INTEGER AS place,
       categoria, worked::DOUBLE AS horas, spent, n_rows,
       worked / nullif(sum(worked) OVER (PARTITION BY libro_id, anio), 0) AS share_of_hours
FROM categories QUALIFY place <= 5
