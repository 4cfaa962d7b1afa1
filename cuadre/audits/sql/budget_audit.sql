-- Budget rows that multiply spending, match nothing, or make reports disagree.
WITH checked AS (
    SELECT *, try_cast(regexp_extract(year_text, '^ *(\d+) *$', 1) AS BIGINT) AS y,
           try_cast(regexp_extract(month_text, '^ *(\d+) *$', 1) AS BIGINT) AS m,
           (y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12) IS TRUE AS has_period,
           count(*) OVER (PARTITION BY libro_id, date_trunc('month', fecha), upper(categoria)) AS copies
    FROM presupuesto
), findings AS (
    SELECT libro_id, fecha, year_text, month_text, categoria, presupuesto, unnest([
        if(fecha IS NULL, 'no_date', NULL),
        if(categoria IS NULL OR categoria = '', 'no_category', NULL),
        if(presupuesto IS NULL OR presupuesto <= 0, 'bad_amount', NULL),
        if(NOT has_period, 'bad_period', NULL),
        if(has_period AND (y <> year(fecha) OR m <> month(fecha)), 'period_mismatch', NULL),
        if(fecha IS NOT NULL AND categoria IS NOT NULL AND copies > 1, 'duplicate', NULL)
    ]) AS finding
    FROM checked
)
FROM findings WHERE finding IS NOT NULL
