-- Foreign holdings in soles at month end, with the gain or loss from exchange rates.
WITH moves AS (
    SELECT libro_id, upper(moneda_nativo) AS moneda, last_day(fecha) AS month_end,
           if(ingreso_gasto = 'Ingreso', 1, -1) AS direction, importe_nativo::DECIMAL(30, 9) AS native, soles
    FROM {{exact_ledger}}
    WHERE ingreso_gasto IN ('Ingreso', 'Gastos') AND upper(moneda_nativo) <> 'PEN'
      AND fecha IS NOT NULL AND importe_nativo IS NOT NULL AND soles IS NOT NULL
), balances AS (
    SELECT DISTINCT libro_id, moneda, month_end,
           (sum(direction * native) OVER so_far)::DOUBLE AS balance_native,
           (sum(direction * soles) OVER so_far)::DOUBLE AS cost_soles
    FROM moves WINDOW so_far AS (PARTITION BY libro_id, moneda ORDER BY month_end)
)
SELECT balances.*, rate, balance_native * rate AS value_soles, value_soles - cost_soles AS gain_soles
FROM balances ASOF LEFT JOIN {{daily_exchange_rates}} rates
  ON rates.moneda = balances.moneda AND month_end >= rates.fecha
