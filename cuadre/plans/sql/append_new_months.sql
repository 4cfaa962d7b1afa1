-- Load only the months that are not stored yet; the rows that were appended.
SELECT incoming.* FROM {{incoming_entries}} incoming
ANTI JOIN {{stored_entries}} old
  ON incoming.libro_id = old.libro_id AND date_trunc('month', incoming.fecha) = date_trunc('month', old.fecha)
