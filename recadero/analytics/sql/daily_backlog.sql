-- uses: active_services, dim_date
WITH spans AS (
    SELECT requested_at::DATE AS opened_on, (
               SELECT min(event_time)::DATE FROM linked_events e
               WHERE e.servicio_id = a.servicio_id AND event_time >= requested_at
                 AND state_name IN ('Terminado completo', 'Anulado')
           ) AS closed_on
    FROM active_services a WHERE requested_at IS NOT NULL
)
SELECT Fecha_Completa AS day,
       (SELECT count(*) FROM spans WHERE opened_on = Fecha_Completa) AS opened,
       (SELECT count(*) FROM spans WHERE closed_on = Fecha_Completa) AS closed,
       (
           SELECT count(*) FROM spans
           WHERE opened_on <= Fecha_Completa AND coalesce(closed_on, 'infinity') > Fecha_Completa
       ) AS open_at_end
FROM dim_date
