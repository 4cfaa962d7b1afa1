-- Every expense in hours of work, falling back to the latest hourly pay.
WITH pay AS {{hourly_pay}},
latest AS (SELECT DISTINCT ON (libro_id) * FROM pay ORDER BY libro_id, fecha DESC NULLS LAST),
rated AS (
    SELECT expense.*, coalesce(own.horas_trabajadas, latest.horas_trabajadas) AS horas_trabajadas,
           coalesce(own.pago_por_hora, latest.pago_por_hora) AS pago_por_hora
    FROM {{exact_ledger}} expense
    JOIN latest ON latest.libro_id = expense.libro_id
    LEFT JOIN pay own ON own.libro_id = expense.libro_id AND last_day(own.fecha) = last_day(expense.fecha)
    WHERE ingreso_gasto = 'Gastos'
)
SELECT libro_id, fecha, year(fecha) AS anio, month(fecha) AS mes, cuenta, categoria, subcategoria, nota, comentario,
       importe_soles AS importe, horas_trabajadas, pago_por_hora,
       round(((soles * 1_000_000_000)::HUGEINT * 1_000_000
              // nullif(pago_por_hora::DECIMAL(26, 2) * 1_000_000_000, 0)::HUGEINT)::BIGINT * 0.000001,
             3)::DOUBLE AS costo_en_horas,
       moneda_cambio AS moneda, fecha_carga
FROM rated
