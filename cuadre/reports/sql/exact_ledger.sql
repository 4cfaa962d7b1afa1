-- The ledger with each row's month, and its amount as a decimal.
-- DuckDB divides decimals as doubles. Where a quotient is rounded, the reports therefore divide whole
-- billionths, to six places cut off, which leaves the digits that decide the rounding as they are.
SELECT *, date_trunc('month', fecha)::DATE AS first_day, importe_soles::DECIMAL(30, 9) AS soles FROM historico
