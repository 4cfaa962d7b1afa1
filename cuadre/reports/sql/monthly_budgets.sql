-- The largest budget per book, month and upper-cased category.
SELECT libro_id, date_trunc('month', fecha)::DATE AS first_day, upper(categoria) AS categoria,
       max(presupuesto) AS largest
FROM presupuesto
WHERE fecha IS NOT NULL AND categoria IS NOT NULL AND presupuesto IS NOT NULL
GROUP BY ALL
