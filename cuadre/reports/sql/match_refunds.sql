-- Each refund with the expense that it most likely repays.
WITH refunds AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM historico WHERE ingreso_gasto = 'Ingreso' AND categoria = 'Reembolsos'
)
SELECT refund.libro_id, refund.fecha, refund.nota, refund.importe_soles,
       count(expense.fecha) OVER (PARTITION BY id) AS n_candidates,
       expense.fecha AS expense_date, expense.importe_soles AS expense_soles, expense.categoria AS expense_category
FROM refunds refund
LEFT JOIN (FROM historico WHERE ingreso_gasto = 'Gastos') expense
  ON expense.libro_id = refund.libro_id AND lower(expense.nota) = lower(refund.nota)
 AND expense.importe_soles >= refund.importe_soles
 AND expense.fecha <= refund.fecha AND expense.fecha >= refund.fecha - 60
QUALIFY row_number()
    OVER (PARTITION BY id ORDER BY expense.importe_soles, expense.fecha DESC, expense.categoria NULLS LAST) = 1
