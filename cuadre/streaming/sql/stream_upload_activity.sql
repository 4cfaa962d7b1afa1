-- Notices, redeliveries, workbooks and active books per day of the upload feed.
SELECT (uploaded_at - INTERVAL 5 HOUR)::DATE AS upload_day, count(*) AS n_events,
       count(DISTINCT upload_id) AS n_objects, count(*) - count(DISTINCT upload_id) AS n_redelivered,
       count(DISTINCT upload_id) FILTER (ends_with(object_name, '.xlsx')) AS n_workbooks,
       count(DISTINCT libro_id) AS n_books
FROM upload_events GROUP BY ALL
