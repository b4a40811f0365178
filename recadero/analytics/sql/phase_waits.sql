-- The transitions that count as phases.
-- uses: state_transitions
SELECT Servicio_ID_Operacional AS servicio_id,
       concat_ws(' -> ', Estado_Anterior, Nombre_Estado) AS Fase,
       date_diff('microsecond', Timestamp_Anterior, Timestamp_Estado) AS micros,
       micros / 3.6e9 AS hours
FROM state_transitions
WHERE Estado_Anterior <> Nombre_Estado AND micros BETWEEN 0 AND 500 * 3600000000 - 1
