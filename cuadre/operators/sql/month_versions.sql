-- Which upload supplied each month, how late it came and which version is current.
WITH claims AS (
    SELECT libro_id, year(fecha) AS anio, month(fecha) AS mes, upload_id, uploaded_at, object_name, count(*) AS n_rows
    FROM {{clean_export_rows}} JOIN (SELECT DISTINCT * FROM upload_events) USING (upload_id)
    WHERE upload_id IN (SELECT upload_id FROM {{validate_uploads}} WHERE status = 'accepted')
    GROUP BY ALL
)
SELECT libro_id, anio, mes, row_number() OVER history AS version, upload_id, n_rows,
       uploaded_at AS valid_from, lead(uploaded_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
       date_diff('month', make_date(anio, mes, 1), (uploaded_at - INTERVAL 5 HOUR)::DATE) AS months_late
FROM claims
WINDOW history AS (PARTITION BY libro_id, anio, mes ORDER BY uploaded_at, object_name, upload_id)
