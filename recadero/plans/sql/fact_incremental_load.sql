-- uses: fact_with_event_id
WITH received AS (
    SELECT servicio_id, upto, coalesce(Novedad_Key, 1) AS incident_key
    FROM mensajeria_novedadesservicio
    JOIN (VALUES (1, DATE '2025-01-01'), (2, DATE '2025-12-01')) batches(upto, cutoff)
        ON fecha_novedad < cutoff
    LEFT JOIN dim_incident ON Novedad_ID_Operacional = tipo_novedad_id AND Novedad_Key > 1
    QUALIFY row_number() OVER (
        PARTITION BY servicio_id, upto ORDER BY fecha_novedad DESC, tipo_novedad_id NULLS LAST
    ) = 1
),
batched AS (
    SELECT f.*, CASE WHEN fecha < '2025-01-01' THEN 1 WHEN fecha < '2025-12-01' THEN 2 ELSE 3 END
               AS inserted_batch
    FROM fact_with_event_id f JOIN mensajeria_estadosservicio ON id = Servicio_Estado_ID
)
SELECT b.* REPLACE (
           row_number() OVER (ORDER BY inserted_batch, Servicio_Estado_ID) AS Servicio_Estado_Key
       ),
       greatest(inserted_batch, CASE
           WHEN Novedad_Key <> coalesce(two.incident_key, 1) THEN 3
           WHEN coalesce(two.incident_key, 1) <> coalesce(one.incident_key, 1) THEN 2
           ELSE 1 END) AS changed_batch
FROM batched b
LEFT JOIN received one ON one.servicio_id = Servicio_ID_Operacional AND one.upto = 1
LEFT JOIN received two ON two.servicio_id = Servicio_ID_Operacional AND two.upto = 2
