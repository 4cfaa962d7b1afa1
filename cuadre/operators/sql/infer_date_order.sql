-- Dates recovered from uploads that were written day first or month first.
WITH slashed AS (
    SELECT row_id, upload_id, regexp_extract(segun_un_periodo, '^(\d{1,2})/(\d{1,2})/(\d{4})', ['a', 'b', 'y']) AS part
    FROM export_rows WHERE regexp_matches(segun_un_periodo, '^\d{1,2}/\d{1,2}/\d{4}( |$)')
), readings AS (
    SELECT row_id, upload_id,
           try_cast(concat_ws('-', part.y, part.b, part.a) AS DATE) AS day_first,
           try_cast(concat_ws('-', part.y, part.a, part.b) AS DATE) AS month_first
    FROM slashed
), judged AS (
    SELECT *, bool_and(day_first IS NOT NULL) OVER upload AS by_day,
           bool_and(month_first IS NOT NULL) OVER upload AS by_month
    FROM readings WINDOW upload AS (PARTITION BY upload_id)
)
SELECT row_id, upload_id,
       CASE WHEN by_day AND by_month THEN 'ambiguous' WHEN by_day THEN 'day_first'
            WHEN by_month THEN 'month_first' ELSE 'invalid' END AS date_order,
       CASE WHEN by_month THEN month_first WHEN by_day THEN day_first END AS fecha
FROM judged
