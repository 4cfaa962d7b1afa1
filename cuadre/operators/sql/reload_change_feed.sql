-- The transactions that the pending uploads would add to the ledger and remove from it.
SELECT libro_id, fecha, cuenta, categoria, subcategoria, nota, ingreso_gasto, importe_soles, comentario,
       count(*) FILTER (tabla IS NULL) AS n_before, count(tabla) AS n_after,
       if(n_after > n_before, 'added', 'removed') AS change_kind
FROM (FROM historico UNION ALL BY NAME FROM {{ingest_export_rows}} WHERE tabla = 'historico')
GROUP BY libro_id, fecha, cuenta, categoria, subcategoria, nota, ingreso_gasto, importe_soles, comentario
HAVING n_before <> n_after
