-- The ledger once the staged uploads are loaded.
SELECT * EXCLUDE (tabla) FROM {{ingest_export_rows}} WHERE tabla = 'historico'
