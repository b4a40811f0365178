-- uses: warehouse_cells
WITH rules(table_name, position, column_name, rules) AS (
    VALUES ('Dim_Fecha', 1, 'Fecha_Key', ['unique']),
           ('Dim_Fecha', 2, 'Fecha_Completa', ['unique']),
           ('Dim_Hora', 1, 'Hora_Key', ['unique']),
           ('Dim_Cliente', 1, 'Cliente_Key', ['unique']),
           ('Dim_Cliente', 3, 'Nombre_Cliente', ['not_null']),
           ('Dim_Geografia', 1, 'Geografia_Key', ['unique']),
           ('Dim_Geografia', 3, 'Ciudad', ['not_null']),
           ('Dim_Sede', 1, 'Sede_Key', ['unique']),
           ('Dim_Sede', 4, 'Cliente_Key', ['not_null']),
           ('Dim_Sede', 5, 'Direccion_Sede', ['not_null']),
           ('Dim_Mensajero', 1, 'Mensajero_Key', ['unique']),
           ('Dim_Mensajero', 3, 'Nombre_Mensajero', ['not_null']),
           ('Dim_Urgencia_Servicio', 1, 'Urgencia_Servicio_Key', ['unique']),
           ('Dim_Urgencia_Servicio', 3, 'Descripcion_Urgencia', ['not_null', 'unique']),
           ('Dim_Estado_Servicio', 1, 'Estado_Servicio_Key', ['unique']),
           ('Dim_Estado_Servicio', 3, 'Nombre_Estado', ['not_null', 'unique']),
           ('Dim_Novedad', 1, 'Novedad_Key', ['unique']),
           ('Dim_Novedad', 3, 'Descripcion_Novedad', ['not_null', 'unique']),
           ('Fact_Cambio_Estado_Servicio', 1, 'Servicio_Estado_Key', ['unique']),
           ('Fact_Cambio_Estado_Servicio', 2, 'Fecha_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 3, 'Hora_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 4, 'Cliente_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 5, 'Sede_Origen_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 6, 'Geografia_Destino_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 8, 'Estado_Servicio_Key', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 12, 'Direccion_Destino', ['not_null']),
           ('Fact_Cambio_Estado_Servicio', 13, 'Timestamp_Estado', ['not_null'])
)
SELECT r.table_name, column_name, rule,
       if(rule = 'unique', count(value) - count(DISTINCT value), count(c.position) - count(value))
           AS violations,
       violations = 0 AS passed
FROM (SELECT *, unnest(rules) AS rule FROM rules) r
LEFT JOIN warehouse_cells c ON c.table_name = r.table_name AND c.position = r.position
GROUP BY 1, 2, 3
