-- The dictionaries that describe each book's comment tags.
SELECT libro_id, row_no, cells[1] AS numero, cells[2] AS nombre, cells[3] AS clave, cells[4] AS posicion,
       cells[5] AS descripcion, cells[6] AS funcion_pandas, cells[7] AS fecha_implementacion
FROM {{sheet_records}}
WHERE kind = 'tag' AND row_no > 1 AND list_count(cells[1:7]) > 0
