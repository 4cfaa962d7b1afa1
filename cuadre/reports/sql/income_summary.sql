-- Monthly gross income, deductions and net income, with the year's average.
WITH months AS (
    SELECT libro_id, first_day,
           sum(if(categoria IN ('Salario', 'Freelance', 'Negocios'), soles, 0)) AS gross,
           sum(if(categoria IN ('Impuestos', 'Jubilación', 'Inversiones'), soles, 0)) AS deducted
    FROM {{exact_ledger}} GROUP BY ALL
)
SELECT libro_id, first_day AS fecha, year(first_day) AS anio, month(first_day) AS mes,
       gross::DOUBLE AS ingreso_bruto, deducted::DOUBLE AS descuentos, (gross - deducted)::DOUBLE AS ingreso_neto,
       round(((sum(gross - deducted) OVER peers * 1_000_000_000)::HUGEINT
              // (count(gross - deducted) OVER peers * 1000))::BIGINT * 0.000001, 2)::DOUBLE AS ingreso_neto_promedio
FROM months
WINDOW peers AS (PARTITION BY libro_id, year(first_day))
