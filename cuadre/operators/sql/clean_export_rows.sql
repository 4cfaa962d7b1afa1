-- Export rows with ledger names, dates, trimmed text, account currency and exchange rate.
WITH stripped AS (
    SELECT *, [regexp_replace(cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               FOR cell IN [categoria, subcategorias, nota, ingreso_gasto, descripcion]] AS texts
    FROM export_rows
)
SELECT row_id, upload_id,
       CASE WHEN regexp_full_match(segun_un_periodo, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
            THEN try_cast(segun_un_periodo[1:10] AS DATE) END AS fecha,
       cuentas AS cuenta, texts[1] AS categoria, texts[2] AS subcategoria, texts[3] AS nota, texts[4] AS ingreso_gasto,
       pen AS importe_soles, importe AS importe_cambio, moneda AS moneda_cambio,
       round_even(pen / nullif(importe, 0) * 10000, 0) / 10000 AS tipo_cambio,
       cuentas_1 AS importe_nativo, CASE WHEN cuentas_1 = pen THEN 'PEN' ELSE moneda END AS moneda_nativo,
       texts[5] AS comentario
FROM stripped
