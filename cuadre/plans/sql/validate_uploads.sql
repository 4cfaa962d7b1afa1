-- Whether each staged upload may be loaded, and why not. The rows of rejects are quarantined.
WITH faults AS (
    SELECT cleaned.upload_id, count(*) AS n_rows,
           count(*) FILTER (fecha IS NULL) AS n_bad_dates, count(*) FILTER (NOT is_valid) AS n_bad_days,
           min(row_no) FILTER (fecha IS NULL OR NOT is_valid) AS first_bad_row
    FROM {{clean_export_rows}} cleaned JOIN export_rows USING (row_id) LEFT JOIN {{days_worked}} USING (row_id)
    GROUP BY ALL
)
SELECT upload_id, libro_id,
       CASE WHEN libro_id IS NULL THEN 'no_event' WHEN NOT ends_with(object_name, '.xlsx') THEN 'ignored'
            WHEN n_rows IS NULL THEN 'empty' WHEN n_bad_dates > 0 THEN 'bad_date' WHEN n_bad_days > 0 THEN 'bad_days'
            ELSE 'accepted' END AS status,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_bad_dates, 0) AS n_bad_dates, coalesce(n_bad_days, 0) AS n_bad_days,
       first_bad_row
FROM (SELECT DISTINCT * FROM upload_events) FULL JOIN faults USING (upload_id)
