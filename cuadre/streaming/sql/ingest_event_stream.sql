-- Reload months from repeated and unordered upload notices; the budget report that this keeps current.
-- Whatever the order of arrival, the report is that of the ledger after a single load.
WITH loaded AS {{loaded_ledger}}
SELECT * FROM (WITH historico AS (FROM loaded) FROM {{budget_vs_actual}})
