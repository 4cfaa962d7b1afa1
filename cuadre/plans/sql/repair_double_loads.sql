-- Remove the older loads of months that hold several; what was removed.
WITH dated AS (
    SELECT *, max(fecha_carga) OVER (PARTITION BY libro_id, date_trunc('month', fecha)) AS kept_load,
           fecha_carga < kept_load AS stale
    FROM {{stored_entries}} WHERE fecha IS NOT NULL
)
SELECT tabla, libro_id, year(fecha) AS anio, month(fecha) AS mes, kept_load,
       count(DISTINCT fecha_carga) FILTER (stale) AS loads_removed,
       count(*) FILTER (stale) AS rows_removed, count(*) FILTER (NOT stale) AS rows_kept,
       coalesce(sum(importe_soles::DECIMAL(30, 9)) FILTER (stale), 0)::DOUBLE AS soles_removed
FROM dated GROUP BY ALL HAVING rows_removed > 0
