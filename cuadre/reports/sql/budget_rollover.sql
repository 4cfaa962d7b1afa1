-- Unspent budget carried from month to month.
WITH RECURSIVE months AS (
    SELECT libro_id, categoria, first_day, largest, coalesce(soles, 0) AS paid,
           largest::DECIMAL(30, 9) - coalesce(soles, 0) AS surplus,
           row_number() OVER (PARTITION BY libro_id, categoria ORDER BY first_day) AS step
    FROM {{monthly_budgets}} LEFT JOIN {{monthly_spending}} USING (libro_id, first_day, categoria)
), carried AS (
    SELECT *, 0::DECIMAL(38, 9) AS brought FROM months WHERE step = 1
    UNION ALL
    SELECT months.*, greatest(carried.brought + carried.surplus, 0)
    FROM carried JOIN months USING (libro_id, categoria) WHERE months.step = carried.step + 1
)
SELECT libro_id, categoria, first_day AS fecha, largest AS presupuesto, paid::DOUBLE AS spent,
       brought::DOUBLE AS carry_in,
       greatest(brought + surplus, 0)::DOUBLE AS carry_out, greatest(-brought - surplus, 0)::DOUBLE AS overrun
FROM carried
