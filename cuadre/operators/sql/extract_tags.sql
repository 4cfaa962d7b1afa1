-- The kind, key and value of the tag that opens each comment.
WITH parts AS (
    SELECT row_id,
           regexp_extract(comentario, '^([^\pZ\t-\r\x1c-\x1f\x85/]+/)[\pZ\t-\r\x1c-\x1f\x85]+([^\n]+)',
               ['key', 'line']) AS tag
    FROM {{clean_export_rows}}
)
SELECT row_id,
       CASE WHEN tag.key = 'C/' THEN 'word' WHEN tag.key <> '' THEN 'text' ELSE 'none' END AS tag_kind,
       nullif(tag.key, '') AS clave,
       CASE tag_kind WHEN 'word' THEN regexp_extract(tag.line, '^[^\pZ\t-\r\x1c-\x1f\x85]+')
           WHEN 'text' THEN tag.line END AS valor
FROM parts
