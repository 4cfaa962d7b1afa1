-- Publish the seven report views; control totals from each.
SELECT view_name, libro_id, count(*) AS n_rows, count(*) - count(measure) AS n_null,
       coalesce(sum(measure::DECIMAL(30, 9)), 0)::DOUBLE AS total
FROM (
    SELECT 'mujeres_agg' AS view_name, libro_id, gasto_mujeres AS measure FROM {{subcategory_share}}
    UNION ALL SELECT 'agregado', libro_id, gasto_acumulado_mes FROM {{budget_vs_actual}}
    UNION ALL SELECT 'acumulado', libro_id, gasto_acumulado_mes FROM {{budget_burn}}
    UNION ALL SELECT 'pago_por_hora', libro_id, neto_mensual FROM {{hourly_pay}}
    UNION ALL SELECT 'costo_en_vida', libro_id, costo_en_horas FROM {{cost_in_hours}}
    UNION ALL SELECT 'ingresos_resumen', libro_id, ingreso_neto FROM {{income_summary}}
    UNION ALL SELECT 'inmuebles', libro_id, balance FROM {{property_balance}}
)
GROUP BY ALL
