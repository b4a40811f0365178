-- Every value of every warehouse table, as text; a table's key is at position 1.
-- uses: fact_state_change
SELECT step, table_name, unnest(range(1, len(cells) + 1)) AS position, unnest(cells) AS value
FROM (
    SELECT 1 AS step, 'Dim_Fecha' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM dim_date
    UNION ALL SELECT 2, 'Dim_Hora', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_time
    UNION ALL SELECT 3, 'Dim_Cliente', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_client
    UNION ALL SELECT 4, 'Dim_Geografia', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_geography
    UNION ALL SELECT 5, 'Dim_Sede', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_site
    UNION ALL SELECT 6, 'Dim_Mensajero', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_courier
    UNION ALL SELECT 7, 'Dim_Urgencia_Servicio', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_urgency
    UNION ALL SELECT 8, 'Dim_Estado_Servicio', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_state
    UNION ALL SELECT 9, 'Dim_Novedad', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_incident
    UNION ALL
    SELECT 10, 'Fact_Cambio_Estado_Servicio', [UNPACK(COLUMNS(*)::TEXT)] FROM fact_state_change
)
