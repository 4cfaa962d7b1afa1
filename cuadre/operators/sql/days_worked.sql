-- The comments that state days worked, with the number if it can be read.
WITH folded AS (
    SELECT row_id, upload_id, lower(replace(descripcion, 'í', 'i')) AS comment FROM export_rows
), remainders AS (
    SELECT *, regexp_replace(replace(comment, 'dias trabajados', ''),
                             '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS remainder
    FROM folded WHERE contains(comment, 'dias trabajados')
)
SELECT row_id, upload_id,
       CASE WHEN regexp_full_match(remainder, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
             AND isfinite(try_cast(remainder AS DOUBLE)) THEN try_cast(remainder AS DOUBLE) END AS dias_trabajados,
       dias_trabajados IS NOT NULL AS is_valid
FROM remainders
