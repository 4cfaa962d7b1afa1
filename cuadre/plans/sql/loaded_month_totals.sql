-- Totals per table, book and month once the staged uploads are loaded.
SELECT tabla, libro_id, year(fecha) AS anio, month(fecha) AS mes, count(*) AS n_rows,
       coalesce(sum(importe_soles::DECIMAL(30, 9)), 0)::DOUBLE AS total_soles,
       count(DISTINCT fecha_carga) AS n_loads, max(fecha_carga) AS last_load
FROM {{ingest_export_rows}}
GROUP BY ALL
