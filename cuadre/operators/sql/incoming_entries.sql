-- The rows of each month's winning upload, cleaned and routed. Lima is five hours behind UTC.
SELECT CASE cuenta WHEN 'Personal' THEN 'emocional' WHEN 'Kilometraje' THEN 'kilometraje' ELSE 'historico' END AS tabla,
       libro_id, fecha, cuenta, categoria, subcategoria, nota, ingreso_gasto, importe_soles,
       if(tabla = 'historico', importe_cambio, NULL) AS importe_cambio, moneda_cambio,
       if(tabla = 'historico', tipo_cambio, NULL) AS tipo_cambio,
       if(tabla = 'historico', importe_nativo, NULL) AS importe_nativo,
       if(tabla = 'historico', moneda_nativo, NULL) AS moneda_nativo, comentario,
       if(tabla = 'historico', dias_trabajados, NULL) AS dias_trabajados, clave, valor,
       valid_from - INTERVAL 5 HOUR AS fecha_carga
FROM {{clean_export_rows}} cleaned
JOIN {{extract_tags}} USING (row_id)
LEFT JOIN {{days_worked}} USING (row_id)
JOIN {{month_versions}} winner
  ON winner.is_current AND winner.upload_id = cleaned.upload_id AND anio = year(fecha) AND mes = month(fecha)
