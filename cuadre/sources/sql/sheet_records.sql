-- The numbered records of all hand-kept sheets, each as a list of cells in which empty means null.
WITH sheets AS (
    SELECT 'budget' AS kind, * FROM budget_sheets
    UNION ALL SELECT 'goal', * FROM goal_sheets
    UNION ALL SELECT 'tag', * FROM tag_sheets
), split AS (
    SELECT kind, libro_id,
           regexp_extract_all(csv_text || chr(10), '((?:"[^"]*"|[^"\r\n])*)(?:\r\n|\n|\r)', 1) AS records
    FROM sheets
), numbered AS (
    SELECT kind, libro_id, generate_subscripts(records, 1)::INTEGER AS row_no, unnest(records) AS record FROM split
)
SELECT kind, libro_id, row_no,
       [nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
FROM numbered
