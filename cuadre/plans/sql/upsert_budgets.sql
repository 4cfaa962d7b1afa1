-- Merge the budget sheets into the budget table; every budget with what happened to it.
WITH sheet AS (
    SELECT libro_id, date_trunc('month', fecha)::DATE AS first_day, upper(categoria) AS categoria,
           arg_max(presupuesto, row_no) AS latest
    FROM {{read_budget_sheets}}
    WHERE fecha IS NOT NULL AND categoria IS NOT NULL AND presupuesto IS NOT NULL
    GROUP BY ALL
)
SELECT libro_id, first_day AS fecha, categoria, coalesce(latest, largest) AS presupuesto, largest AS previous,
       CASE WHEN largest IS NULL THEN 'inserted' WHEN latest IS NULL THEN 'kept'
            WHEN latest = largest THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {{monthly_budgets}} FULL JOIN sheet USING (libro_id, first_day, categoria)
