-- A gap-free table of daily exchange rates.
WITH observed AS (
    SELECT upper(moneda_cambio) AS moneda, fecha AS observed_on, median(tipo_cambio) AS rate, count(*) AS n
    FROM historico WHERE fecha IS NOT NULL AND tipo_cambio > 0 AND upper(moneda_cambio) <> 'PEN' GROUP BY ALL
), calendar AS (
    SELECT moneda, unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS fecha
    FROM observed GROUP BY moneda
)
SELECT calendar.moneda, fecha, rate, if(fecha = observed_on, n, 0) AS n_observed, observed_on
FROM calendar ASOF JOIN observed ON observed.moneda = calendar.moneda AND fecha >= observed_on
