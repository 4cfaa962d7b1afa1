-- The rows of the ledger and both side tables.
SELECT 'historico' AS tabla, * FROM historico
UNION ALL BY NAME SELECT 'emocional' AS tabla, * FROM emocional
UNION ALL BY NAME SELECT 'kilometraje' AS tabla, * FROM kilometraje
