-- The goal budget sheets, with exact decimals and booleans.
WITH readings AS (
    SELECT libro_id, row_no, cells,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(cell AS DECIMAL(38, 9)) END FOR cell IN cells] AS numbers,
           [CASE lower(trim(cell, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END FOR cell IN cells] AS flags
    FROM {{sheet_records}}
    WHERE kind = 'goal' AND row_no > 4 AND list_count(cells[1:10]) > 0
)
SELECT libro_id, row_no, cells[1] AS categoria, cells[2] AS subcategoria, cells[3] AS articulo,
       numbers[4] AS importe, numbers[5] AS importe_real, cells[6] AS nota, flags[7] AS recurrente,
       cells[8] AS frecuencia_anual, flags[9] AS indispensable, flags[10] AS necesario_alquiler,
       (list_count([cells[4], cells[5], cells[7], cells[9], cells[10]])
        - list_count([numbers[4], numbers[5]]) - list_count([flags[7], flags[9], flags[10]]))::INTEGER AS bad_cells
FROM readings
