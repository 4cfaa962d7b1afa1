-- Every property transaction with that property's balance for the month.
WITH tagged AS (
    SELECT *,
           sum(if(ingreso_gasto = 'Ingreso' AND subcategoria = 'Inmuebles' AND categoria <> 'Reembolsos', soles, 0))
               OVER peers AS rent,
           sum(if(ingreso_gasto = 'Gastos' AND categoria = 'Inversiones', soles, 0)) OVER peers AS upkeep
    FROM {{exact_ledger}} WHERE clave = 'Inm/'
    WINDOW peers AS (PARTITION BY libro_id, first_day, valor)
)
SELECT libro_id, fecha, first_day AS fecha_trunc, year(fecha) AS anio, month(fecha) AS mes, nota, valor,
       importe_soles AS importe, round(rent, 2)::DOUBLE AS ingreso_inmueble,
       round(upkeep, 2)::DOUBLE AS gastos_inmueble,
       round(rent - upkeep, 2)::DOUBLE AS balance, comentario
FROM tagged
