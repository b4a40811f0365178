-- uses: warehouse_cells
WITH refs(child_table, position, child_column, parent_table) AS (
    VALUES ('Fact_Cambio_Estado_Servicio', 2, 'Fecha_Key', 'Dim_Fecha'),
           ('Fact_Cambio_Estado_Servicio', 3, 'Hora_Key', 'Dim_Hora'),
           ('Fact_Cambio_Estado_Servicio', 4, 'Cliente_Key', 'Dim_Cliente'),
           ('Fact_Cambio_Estado_Servicio', 5, 'Sede_Origen_Key', 'Dim_Sede'),
           ('Fact_Cambio_Estado_Servicio', 6, 'Geografia_Destino_Key', 'Dim_Geografia'),
           ('Fact_Cambio_Estado_Servicio', 7, 'Mensajero_Key', 'Dim_Mensajero'),
           ('Fact_Cambio_Estado_Servicio', 8, 'Estado_Servicio_Key', 'Dim_Estado_Servicio'),
           ('Fact_Cambio_Estado_Servicio', 9, 'Urgencia_Servicio_Key', 'Dim_Urgencia_Servicio'),
           ('Fact_Cambio_Estado_Servicio', 10, 'Novedad_Key', 'Dim_Novedad'),
           ('Dim_Sede', 4, 'Cliente_Key', 'Dim_Cliente'),
           ('Dim_Sede', 6, 'Geografia_Key', 'Dim_Geografia')
)
SELECT child_table, child_column, parent_table, count(c.position) AS total_rows,
       count(c.position) - count(c.value) AS null_keys,
       count(*) FILTER (c.value = '-1') AS sentinel_keys,
       count(*) FILTER (c.value <> '-1' AND p.value IS NULL) AS orphan_keys,
       count(p.value) AS matched_keys
FROM refs r
LEFT JOIN warehouse_cells c ON c.table_name = child_table AND c.position = r.position
LEFT JOIN warehouse_cells p ON p.table_name = parent_table AND p.position = 1 AND p.value = c.value
GROUP BY ALL
