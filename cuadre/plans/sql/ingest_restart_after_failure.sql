-- Let a load die between its table writes and restart it; totals per table and month afterwards.
-- A restarted load leaves what an undisturbed one does.
SELECT * FROM {{loaded_month_totals}}
