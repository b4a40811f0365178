-- uses: linked_events, active_services, known_cities, dim_date
SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(Ano, Trimestre, Numero_Mes)) + 1]
           AS time_level,
       ['city', 'province', 'country'][bit_count(grouping(departamento_id, ciudad_id)) + 1]
           AS place_level,
       Ano, Trimestre, Numero_Mes, departamento_id, ciudad_id,
       count(*) AS events, count(DISTINCT servicio_id) AS services
FROM linked_events
JOIN active_services USING (servicio_id)
JOIN known_cities ON ciudad_id = destination_id
JOIN dim_date ON Fecha_Completa = fecha
GROUP BY ROLLUP (Ano, Trimestre, Numero_Mes), ROLLUP (departamento_id, ciudad_id)
HAVING count(*) > 0
