-- Control totals from the seven views, before and after the staged uploads are loaded.
WITH loaded AS {{loaded_ledger}}
SELECT 'before' AS stage, * FROM {{publish_report_views}}
UNION ALL
SELECT 'after', * FROM (WITH historico AS (FROM loaded) FROM {{publish_report_views}})
