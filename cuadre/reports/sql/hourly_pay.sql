-- Each month's net salary per hour worked.
WITH months AS (
    SELECT libro_id, first_day, max(fecha) AS fecha,
           sum(if(categoria = 'Salario', soles, 0)) AS gross, sum(if(categoria <> 'Salario', soles, 0)) AS withheld,
           sum(dias_trabajados::DECIMAL(30, 9)) AS days_paid,
           first(fecha_carga ORDER BY fecha DESC, fecha_carga DESC) AS fecha_carga
    FROM {{exact_ledger}}
    WHERE categoria = 'Salario' OR nota IN ('Aporte AFP', 'Seguro AFP', 'Quinta categoría')
    GROUP BY libro_id, first_day
), worked AS (
    SELECT *, round(days_paid * 0.723, 2) AS working_days,
           (((gross - withheld) * 1_000_000_000)::HUGEINT * 1_000_000
            // nullif(working_days * 8 * 1_000_000_000, 0)::HUGEINT)::BIGINT * 0.000001 AS rate
    FROM months
)
SELECT libro_id, fecha, year(fecha) AS anio, month(fecha) AS mes,
       gross::DOUBLE AS bruto_mensual, withheld::DOUBLE AS descuentos, (gross - withheld)::DOUBLE AS neto_mensual,
       days_paid::DOUBLE AS trabajo_mensual, working_days::DOUBLE AS trabajo_neto,
       (working_days * 8)::DOUBLE AS horas_trabajadas,
       round(rate, 2)::DOUBLE AS pago_por_hora, fecha_carga
FROM worked
