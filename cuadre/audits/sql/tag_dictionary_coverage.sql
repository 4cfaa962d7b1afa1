-- The tag keys that each book uses, against those that it documents.
WITH defined AS (
    SELECT libro_id, trim(clave, ' ') AS clave, first(nombre ORDER BY row_no) AS nombre, count(*) AS definitions
    FROM {{read_tag_sheets}} WHERE trim(clave, ' ') <> '' GROUP BY ALL
), used AS (
    SELECT libro_id, clave, count(*) AS uses, min(fecha) AS first_used, max(fecha) AS last_used
    FROM {{stored_entries}} WHERE clave IS NOT NULL GROUP BY ALL
)
SELECT libro_id, clave, nombre, coalesce(definitions, 0) AS n_definitions, coalesce(uses, 0) AS n_rows, first_used,
       last_used,
       CASE WHEN definitions IS NULL THEN 'undocumented' WHEN uses IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM defined FULL JOIN used USING (libro_id, clave)
