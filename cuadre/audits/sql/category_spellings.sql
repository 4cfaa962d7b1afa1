-- Categories typed in another case or without accents, which exact reports miss.
WITH spellings AS (
    SELECT categoria,
           first(categoria)
               OVER (PARTITION BY lower(strip_accents(trim(categoria, ' '))) ORDER BY count(*) DESC,
                   categoria) AS canonical
    FROM historico WHERE categoria IS NOT NULL GROUP BY categoria
)
SELECT libro_id, categoria, canonical, count(*) AS n_rows,
       coalesce(sum(importe_soles::DECIMAL(30, 9)), 0)::DOUBLE AS soles
FROM historico JOIN spellings USING (categoria)
WHERE categoria <> canonical
GROUP BY ALL
