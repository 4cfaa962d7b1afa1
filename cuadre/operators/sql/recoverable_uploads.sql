-- The uploads with slashed dates, and the verdict that each gets once those are recovered.
WITH slashed AS {{infer_date_order}},
recovered AS (
    SELECT export_rows.* REPLACE (coalesce(fecha::VARCHAR, segun_un_periodo) AS segun_un_periodo)
    FROM export_rows LEFT JOIN slashed ON slashed.row_id = export_rows.row_id AND date_order <> 'ambiguous'
)
SELECT upload_id, libro_id, date_order, status, n_rows, n_bad_dates
FROM (WITH export_rows AS (FROM recovered) FROM {{validate_uploads}})
JOIN (SELECT DISTINCT upload_id, date_order FROM slashed) USING (upload_id)
