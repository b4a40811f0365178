-- uses: state_events_enriched
WITH members AS (
    SELECT 'cliente' AS entidad, cliente_id AS member_id, nombre, true AS in_source FROM cliente
    UNION ALL SELECT 'sede', sede_id, nombre, true FROM sede),
uses AS (
    SELECT entidad, member_id, count(*) AS events
    FROM (
        SELECT unnest(['cliente', 'sede']) AS entidad,
               unnest([cliente_id, Sede_Origen_ID]) AS member_id
        FROM state_events_enriched)
    WHERE member_id IS NOT NULL GROUP BY ALL),
records AS (
    SELECT entidad, if(entidad = 'cliente', cliente_id, sede_id) AS member_id, nombre AS late_name,
           true AS has_arrived
    FROM maestro_cambios WHERE operacion <> 'D'
    QUALIFY row_number() OVER (
        PARTITION BY entidad, member_id ORDER BY fecha_cambio DESC, cambio_id DESC) = 1)
SELECT if(entidad = 'cliente', 'Dim_Cliente', 'Dim_Sede') AS table_name, member_id,
       row_number() OVER (PARTITION BY entidad ORDER BY in_source NULLS LAST, member_id)
           AS member_key,
       if(in_source, nombre, late_name) AS member_name,
       CASE WHEN in_source THEN 'source' WHEN has_arrived THEN 'filled' ELSE 'placeholder' END
           AS status,
       coalesce(events, 0) AS fact_rows
FROM members FULL JOIN uses USING (entidad, member_id) LEFT JOIN records USING (entidad, member_id)
