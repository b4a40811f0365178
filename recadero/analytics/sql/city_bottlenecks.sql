-- uses: phase_waits, active_services, known_cities
SELECT ciudad_id, Fase, count(*) AS pairs, avg(hours) AS mean_hours,
       list_sort(list(hours))[(9 * count(*) + 9) // 10] AS p90_hours,
       sum(micros) / nullif(sum(sum(micros)) OVER (PARTITION BY ciudad_id), 0) AS time_share,
       (row_number() OVER (PARTITION BY ciudad_id ORDER BY sum(micros) DESC, Fase))::INT
           AS phase_rank
FROM phase_waits
JOIN active_services USING (servicio_id)
JOIN known_cities ON ciudad_id = origin_id
GROUP BY ciudad_id, Fase
