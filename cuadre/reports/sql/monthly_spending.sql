-- Spending per book, month and upper-cased category.
SELECT libro_id, first_day, upper(categoria) AS categoria, sum(soles) AS soles
FROM {{exact_ledger}}
WHERE ingreso_gasto = 'Gastos' AND fecha IS NOT NULL AND categoria IS NOT NULL AND soles IS NOT NULL
GROUP BY ALL
