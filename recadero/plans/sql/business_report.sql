-- uses: services_by_month, requests_by_weekday, requests_by_hour, client_month_grid
-- uses: top_couriers, top_sites, avg_delivery_hours, phase_delays, incident_frequency
SELECT 1 AS question, 'services_by_month' AS analysis, count(*) AS row_count,
       sum(Total_Servicios)::DOUBLE AS measure_sum FROM services_by_month
UNION ALL SELECT 2, 'requests_by_weekday', count(*), sum(Total_Servicios) FROM requests_by_weekday
UNION ALL SELECT 3, 'requests_by_hour', count(*), sum(Total_Servicios) FROM requests_by_hour
UNION ALL SELECT 4, 'client_month_grid', count(*), sum(Total_Servicios) FROM client_month_grid
UNION ALL SELECT 5, 'top_couriers', count(*), sum(Total_Servicios_Prestados) FROM top_couriers
UNION ALL SELECT 6, 'top_sites', count(*), sum(Total_Servicios) FROM top_sites
UNION ALL
SELECT 7, 'avg_delivery_hours', count(*), sum(Tiempo_Promedio_Total_Horas) FROM avg_delivery_hours
UNION ALL SELECT 8, 'phase_delays', count(*), sum(Tiempo_Promedio_Horas) FROM phase_delays
UNION ALL SELECT 9, 'incident_frequency', count(*), sum(Total_Ocurrencias) FROM incident_frequency
