-- The dated rows of the three tables, as they read back from workbooks.
WITH written AS (
    SELECT libro_id, fecha, importe_soles, importe_cambio, importe_nativo, [
        if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL,
           regexp_replace(cell, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g'))
        FOR cell IN [cuenta, categoria, subcategoria, nota, ingreso_gasto, comentario, moneda_cambio]
    ] AS texts
    FROM {{stored_entries}} WHERE fecha IS NOT NULL
)
SELECT libro_id, fecha || ' 00:00:00' AS segun_un_periodo, texts[1] AS cuentas, texts[2] AS categoria,
       texts[3] AS subcategorias, texts[4] AS nota, importe_soles AS pen, texts[5] AS ingreso_gasto,
       texts[6] AS descripcion, importe_cambio AS importe, texts[7] AS moneda, importe_nativo AS cuentas_1
FROM written
