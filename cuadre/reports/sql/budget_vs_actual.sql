-- Each category's monthly spending beside its budget.
SELECT expense.libro_id, first_day AS fecha, expense.categoria,
       sum(soles)::DOUBLE AS gasto_acumulado_mes, max(budget.presupuesto) AS presupuesto
FROM {{exact_ledger}} expense
LEFT JOIN presupuesto budget
  ON budget.libro_id = expense.libro_id AND date_trunc('month', budget.fecha) = first_day
 AND upper(budget.categoria) = upper(expense.categoria)
WHERE ingreso_gasto = 'Gastos'
GROUP BY ALL
