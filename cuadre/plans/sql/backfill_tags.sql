-- Parse the stored comments again; the rows whose tag changed.
WITH stripped AS (
    SELECT *, regexp_replace(comentario, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS comment
    FROM {{stored_entries}}
), parts AS (
    SELECT *,
           regexp_extract(comment, '^([^\pZ\t-\r\x1c-\x1f\x85/]+/)[\pZ\t-\r\x1c-\x1f\x85]+([^\n]+)',
               ['key', 'line']) AS tag
    FROM stripped
), retagged AS (
    SELECT tabla, libro_id, fecha, comentario, fecha_carga, clave AS old_clave, valor AS old_valor,
           nullif(tag.key, '') AS clave,
           nullif(if(tag.key = 'C/', regexp_extract(tag.line, '^[^\pZ\t-\r\x1c-\x1f\x85]+'), tag.line), '') AS valor
    FROM parts
)
FROM retagged WHERE clave IS DISTINCT FROM old_clave OR valor IS DISTINCT FROM old_valor
