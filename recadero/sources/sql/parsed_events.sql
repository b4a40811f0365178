-- Every event with its time of day, its event time and its state, where those are valid.
SELECT e.*, e.fecha + e.clock AS event_time, s.id IS NOT NULL AS state_known, s.nombre AS state_name
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(hora, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?')
        THEN try_cast(hora AS TIME) END AS clock
    FROM mensajeria_estadosservicio
) e
LEFT JOIN catalogo s ON s.lista = 'estado' AND s.id = e.estado_id
