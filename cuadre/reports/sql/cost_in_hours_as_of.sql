-- Every expense in hours of work, at the hourly pay known at its time.
WITH rates AS (
    SELECT libro_id, date_trunc('month', fecha)::DATE AS rate_month, pago_por_hora
    FROM {{hourly_pay}} WHERE fecha IS NOT NULL AND pago_por_hora > 0
)
SELECT expense.libro_id, fecha, categoria, nota, importe_soles, rate_month, pago_por_hora,
       round(((soles * 1_000_000_000)::HUGEINT * 1_000_000
              // nullif(pago_por_hora::DECIMAL(26, 2) * 1_000_000_000, 0)::HUGEINT)::BIGINT * 0.000001,
             3)::DOUBLE AS costo_en_horas
FROM {{exact_ledger}} expense ASOF LEFT JOIN rates ON rates.libro_id = expense.libro_id AND fecha >= rate_month
WHERE ingreso_gasto = 'Gastos'
