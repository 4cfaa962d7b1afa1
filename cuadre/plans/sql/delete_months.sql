-- Clear the months that the accepted uploads cover; what each table and book lost and kept.
SELECT tabla, old.libro_id, count(*) AS rows_before, count(anio) AS rows_deleted, count(*) - count(anio) AS rows_left,
       coalesce(sum(importe_soles::DECIMAL(30, 9)) FILTER (anio IS NULL), 0)::DOUBLE AS soles_left
FROM {{stored_entries}} old LEFT JOIN {{month_versions}} cleared
  ON is_current AND cleared.libro_id = old.libro_id AND anio = year(fecha) AND mes = month(fecha)
GROUP BY ALL
