-- The monthly budget sheets as typed rows.
WITH typed AS (
    SELECT libro_id, row_no, cells,
           CASE WHEN regexp_full_match(cells[1], ' *\d{4}-\d\d-\d\d *')
               THEN try_cast(trim(cells[1], ' ') AS DATE) END AS fecha,
           CASE WHEN regexp_full_match(cells[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(cells[5] AS DOUBLE)) THEN try_cast(cells[5] AS DOUBLE) END AS presupuesto
    FROM {{sheet_records}}
    WHERE kind = 'budget' AND row_no > 1 AND list_count(cells[1:5]) > 0
)
SELECT libro_id, row_no, fecha, cells[2] AS year_text, cells[3] AS month_text, cells[4] AS categoria, presupuesto,
       (cells[1] IS NOT NULL AND fecha IS NULL)::INTEGER
           + (cells[5] IS NOT NULL AND presupuesto IS NULL)::INTEGER AS bad_cells
FROM typed
