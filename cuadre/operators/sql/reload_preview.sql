-- What each pending upload would do to each table.
WITH sides AS (
    SELECT tabla, libro_id, fecha, importe_soles::DECIMAL(30, 9) AS soles, false AS is_new FROM {{stored_entries}}
    UNION ALL SELECT tabla, libro_id, fecha, importe_soles::DECIMAL(30, 9), true FROM {{incoming_entries}}
)
SELECT sides.libro_id, anio, mes, tabla, upload_id,
       count(*) FILTER (NOT is_new) AS rows_stored, count(*) FILTER (is_new) AS rows_incoming,
       coalesce(sum(soles) FILTER (NOT is_new), 0)::DOUBLE AS soles_stored,
       coalesce(sum(soles) FILTER (is_new), 0)::DOUBLE AS soles_incoming,
       count(DISTINCT fecha) - count(DISTINCT fecha) FILTER (is_new) AS days_lost
FROM sides JOIN {{month_versions}} winner
  ON is_current AND winner.libro_id = sides.libro_id AND anio = year(fecha) AND mes = month(fecha)
GROUP BY ALL
