-- Payroll months whose hourly pay is missing or cannot be right.
WITH months AS (
    SELECT *, row_number() OVER (PARTITION BY libro_id ORDER BY fecha DESC NULLS LAST) = 1 AS is_fallback
    FROM {{hourly_pay}}
), findings AS (
    SELECT libro_id, anio, mes, neto_mensual, trabajo_mensual, pago_por_hora, is_fallback, unnest([
        if(fecha IS NULL, 'undated', NULL),
        if(bruto_mensual > 0, NULL, 'no_salary'),
        if(bruto_mensual > 0 AND descuentos >= bruto_mensual, 'withheld_too_much', NULL),
        if(trabajo_mensual > 0, NULL, 'no_days'),
        if(trabajo_mensual > 31, 'too_many_days', NULL)
    ]) AS finding
    FROM months
)
FROM findings WHERE finding IS NOT NULL
