-- Monthly spending per category, net of the refunds traced to it.
WITH spending AS (
    SELECT libro_id, first_day, categoria, coalesce(sum(soles), 0) AS paid
    FROM {{exact_ledger}} WHERE ingreso_gasto = 'Gastos' GROUP BY ALL
), repaid AS (
    SELECT libro_id AS book, date_trunc('month', expense_date)::DATE AS expense_month, expense_category,
           count(*) AS n, sum(importe_soles::DECIMAL(30, 9)) AS returned
    FROM {{match_refunds}} WHERE n_candidates > 0 GROUP BY ALL
)
SELECT libro_id, first_day AS fecha, categoria, paid::DOUBLE AS spent, coalesce(n, 0) AS n_refunds,
       coalesce(returned, 0)::DOUBLE AS refunded, (paid - coalesce(returned, 0))::DOUBLE AS net_spent
FROM spending LEFT JOIN repaid
  ON book = libro_id AND expense_month = first_day AND expense_category IS NOT DISTINCT FROM categoria
