-- The book months that the pending uploads would replace, each with the upload that wins it.
SELECT libro_id, anio, mes, uploaded_at, object_name, upload_id, n_rows
FROM {{month_versions}} JOIN (SELECT DISTINCT * FROM upload_events) USING (upload_id, libro_id)
WHERE is_current
