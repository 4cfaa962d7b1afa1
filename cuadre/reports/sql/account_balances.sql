-- Each account's daily running balance in its own currency.
WITH days AS (
    SELECT libro_id, cuenta, moneda_nativo, fecha,
           sum(if(ingreso_gasto = 'Ingreso', importe_nativo::DECIMAL(30, 9), 0)) AS paid_in,
           sum(if(ingreso_gasto = 'Gastos', importe_nativo::DECIMAL(30, 9), 0)) AS paid_out
    FROM historico WHERE fecha IS NOT NULL AND importe_nativo IS NOT NULL AND ingreso_gasto IN ('Ingreso', 'Gastos')
    GROUP BY ALL
)
SELECT libro_id, cuenta, moneda_nativo, fecha, paid_in::DOUBLE AS inflow, paid_out::DOUBLE AS outflow,
       (sum(paid_in - paid_out) OVER (PARTITION BY libro_id, cuenta, moneda_nativo ORDER BY fecha))::DOUBLE AS balance
FROM days
