-- Monthly spending on one subcategory as a share of income.
WITH months AS (
    SELECT libro_id, first_day,
           sum(if(ingreso_gasto = 'Ingreso' AND categoria <> 'Cuotas de terceros', soles, 0)) AS earned,
           sum(if(ingreso_gasto = 'Gastos' AND subcategoria = 'Mujeres' AND categoria <> 'Préstamos', soles,
               0)) AS spent
    FROM {{exact_ledger}} GROUP BY ALL
), shares AS (
    SELECT *, ((spent * 1_000_000_000)::HUGEINT * 1_000_000
               // nullif(earned * 1_000_000_000, 0)::HUGEINT)::BIGINT * 0.000001 AS share
    FROM months
)
SELECT libro_id, first_day AS fecha_trunc, year(first_day) AS anio, month(first_day) AS mes,
       round(earned, 2)::DOUBLE AS ingreso_total, round(spent, 3)::DOUBLE AS gasto_mujeres,
       regexp_replace(round(100 * share, 2)::VARCHAR, '\.?0+$', '') || '%' AS porc_mujeres
FROM shares
