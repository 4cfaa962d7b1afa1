-- Each workbook's notice paired with that of its CSV copy, and the notices that lack their partner.
WITH notices AS (
    SELECT DISTINCT libro_id, upload_id, uploaded_at, object_name LIKE 'csv/%.csv' AS is_copy,
           if(is_copy, object_name[5:-5], object_name[6:-6]) AS stem
    FROM upload_events WHERE object_name LIKE 'xlsx/%.xlsx' OR object_name LIKE 'csv/%.csv'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY libro_id, stem ORDER BY uploaded_at, is_copy, upload_id)
              - is_copy::INT AS pair
    FROM notices
)
SELECT libro_id, stem,
       CASE WHEN original_id IS NULL THEN 'no_original' WHEN copy_id IS NULL THEN 'no_copy' ELSE 'paired' END AS status,
       original_id, original_at, copy_id, copy_at
FROM (SELECT libro_id, stem, pair, upload_id AS original_id, uploaded_at AS original_at FROM numbered WHERE NOT is_copy)
FULL JOIN (SELECT libro_id, stem, pair, upload_id AS copy_id, uploaded_at AS copy_at FROM numbered WHERE is_copy)
USING (libro_id, stem, pair)
