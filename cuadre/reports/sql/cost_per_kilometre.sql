-- Monthly transport spending per kilometre of the driving log.
WITH trips AS (
    SELECT libro_id, date_trunc('month', fecha)::DATE AS first_day, count(*) AS n_trips,
           sum(importe_soles::DECIMAL(30, 9))::DOUBLE AS km
    FROM kilometraje WHERE fecha IS NOT NULL AND importe_soles > 0 GROUP BY ALL
), transport AS (
    SELECT libro_id, first_day, sum(soles) AS paid, sum(soles) FILTER (subcategoria = 'Combustible') AS fuel
    FROM {{exact_ledger}} WHERE ingreso_gasto = 'Gastos' AND categoria = 'Transporte' GROUP BY ALL
)
SELECT libro_id, year(first_day) AS anio, month(first_day) AS mes, n_trips, km,
       coalesce(paid, 0)::DOUBLE AS transport_soles, coalesce(fuel, 0)::DOUBLE AS fuel_soles,
       transport_soles / km AS soles_per_km, fuel_soles / km AS fuel_per_km
FROM trips LEFT JOIN transport USING (libro_id, first_day)
