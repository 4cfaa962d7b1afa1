-- Store the income summary, load the staged uploads and redo the years affected; the final report.
WITH loaded AS {{loaded_ledger}},
report AS (WITH historico AS (FROM loaded) FROM {{income_summary}})
SELECT report.*, coalesce(refreshed, false) AS refreshed
FROM report LEFT JOIN (SELECT DISTINCT libro_id, anio, true AS refreshed FROM {{month_versions}}) USING (libro_id, anio)
