-- Spending subtotals from all books down to subcategories.
WITH totals AS (
    SELECT (4 - bit_count(grouping(libro_id, anio, categoria, subcategoria)))::INTEGER AS depth,
           libro_id, anio, categoria, subcategoria, count(*) AS n_rows, sum(soles) AS soles
    FROM (SELECT *, year(fecha) AS anio FROM {{exact_ledger}} WHERE ingreso_gasto = 'Gastos' AND soles IS NOT NULL)
    GROUP BY ROLLUP (libro_id, anio, categoria, subcategoria) HAVING n_rows > 0
)
SELECT * EXCLUDE (soles), soles::DOUBLE AS spent,
       if(depth > 0, soles / nullif(sum(soles) OVER siblings, 0), NULL) AS share_of_parent
FROM totals
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, libro_id, NULL), if(depth > 2, anio, NULL),
    if(depth > 3, categoria, NULL))
