-- uses: fact_state_change
SELECT 'Dim_Fecha' AS table_name, 1 AS step, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'Dim_Hora', 2, count(*) FROM dim_time
UNION ALL SELECT 'Dim_Cliente', 3, count(*) FROM dim_client
UNION ALL SELECT 'Dim_Geografia', 4, count(*) FROM dim_geography
UNION ALL SELECT 'Dim_Sede', 5, count(*) FROM dim_site
UNION ALL SELECT 'Dim_Mensajero', 6, count(*) FROM dim_courier
UNION ALL SELECT 'Dim_Urgencia_Servicio', 7, count(*) FROM dim_urgency
UNION ALL SELECT 'Dim_Estado_Servicio', 8, count(*) FROM dim_state
UNION ALL SELECT 'Dim_Novedad', 9, count(*) FROM dim_incident
UNION ALL SELECT 'Fact_Cambio_Estado_Servicio', 10, count(*) FROM fact_state_change
