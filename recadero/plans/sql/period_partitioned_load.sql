-- uses: fact_state_change
SELECT coalesce(strftime(Fecha_Completa, '%Y-%m'), 'unknown') AS period, count(*) AS row_count,
       count(DISTINCT Servicio_ID_Operacional) AS services,
       min(Servicio_Estado_Key) AS min_key, max(Servicio_Estado_Key) AS max_key
FROM fact_state_change LEFT JOIN dim_date USING (Fecha_Key)
GROUP BY ALL
