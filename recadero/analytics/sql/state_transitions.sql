-- uses: linked_events
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY servicio_id ORDER BY estado_id, event_time NULLS FIRST, id
           ) AS place
    FROM linked_events WHERE state_known
)
SELECT e.id AS Servicio_Estado_ID, e.servicio_id AS Servicio_ID_Operacional,
       if(e.place = 1, 'Solicitado', p.state_name) AS Estado_Anterior,
       e.state_name AS Nombre_Estado,
       p.event_time AS Timestamp_Anterior, e.event_time AS Timestamp_Estado,
       date_diff('microsecond', p.event_time, e.event_time) / 3.6e9 AS Duracion_Horas
FROM numbered e LEFT JOIN numbered p ON p.servicio_id = e.servicio_id AND p.place = e.place - 1
