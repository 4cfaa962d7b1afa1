-- Load a backlog of staged uploads; all rows of the three tables afterwards.
WITH incoming AS {{incoming_entries}}
SELECT old.* FROM {{stored_entries}} old
ANTI JOIN incoming
  ON incoming.libro_id = old.libro_id AND date_trunc('month', incoming.fecha) = date_trunc('month', old.fecha)
UNION ALL BY NAME FROM incoming
