-- Append the budget sheets to the budget table; all its rows afterwards.
SELECT * FROM presupuesto
UNION ALL
SELECT libro_id, fecha, coalesce(year_text, year(fecha)::VARCHAR), coalesce(month_text, month(fecha)::VARCHAR),
       categoria, presupuesto
FROM {{read_budget_sheets}} WHERE bad_cells = 0 AND fecha IS NOT NULL
