-- uses: warehouse_refresh, warehouse_cells
WITH layouts(step, names) AS (VALUES
    (1, 'Fecha_Key Fecha_Completa Ano Trimestre Numero_Mes Nombre_Mes Numero_Dia_Mes '
        || 'Numero_Dia_Semana Nombre_Dia_Semana Es_Fin_Semana'),
    (2, 'Hora_Key Hora_Completa Hora_Del_Dia Minuto_De_La_Hora Franja_Horaria'),
    (3, 'Cliente_Key Cliente_ID_Operacional Nombre_Cliente Industria_Cliente'),
    (4, 'Geografia_Key Ciudad_ID_Operacional Ciudad Departamento Pais'),
    (5, 'Sede_Key Sede_ID_Operacional Nombre_Sede Cliente_Key Direccion_Sede Geografia_Key'),
    (6, 'Mensajero_Key Mensajero_ID_Operacional Nombre_Mensajero Tipo_Vehiculo'),
    (7, 'Urgencia_Servicio_Key Urgencia_ID_Operacional Descripcion_Urgencia Categoria_Urgencia'),
    (8, 'Estado_Servicio_Key Orden_Estado Nombre_Estado'),
    (9, 'Novedad_Key Novedad_ID_Operacional Descripcion_Novedad Categoria_Novedad'),
    (10, 'Servicio_Estado_Key Fecha_Key Hora_Key Cliente_Key Sede_Origen_Key Geografia_Destino_Key '
        || 'Mensajero_Key Estado_Servicio_Key Urgencia_Servicio_Key Novedad_Key '
        || 'Servicio_ID_Operacional Direccion_Destino Timestamp_Estado Contador_Estados')),
listed AS (
    SELECT step, unnest(split(names, ' ')) AS column_name,
           generate_subscripts(split(names, ' '), 1) AS position
    FROM layouts)
SELECT r.table_name, column_name, position::INT AS position, row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM listed JOIN warehouse_refresh r USING (step) LEFT JOIN warehouse_cells USING (step, position)
GROUP BY r.table_name, column_name, position, row_count
