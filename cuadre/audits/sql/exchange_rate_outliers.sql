-- Foreign transactions whose rate is far from what all books paid that month.
WITH observed AS (
    SELECT *, upper(moneda_cambio) AS moneda, tipo_cambio::DECIMAL(30, 10) AS rate,
           median(rate) OVER peers AS middle, count(*) OVER peers AS n
    FROM historico WHERE fecha IS NOT NULL AND tipo_cambio > 0 AND upper(moneda_cambio) <> 'PEN'
    WINDOW peers AS (PARTITION BY upper(moneda_cambio), date_trunc('month', fecha))
)
SELECT libro_id, fecha, moneda, importe_soles, importe_cambio, tipo_cambio, middle::DOUBLE AS month_rate,
       rate / middle - 1 AS deviation
FROM observed WHERE n >= 3 AND abs(rate - middle) * 10 > middle
