-- Each service's latest incident; an undated one is the latest of all.
SELECT * FROM mensajeria_novedadesservicio
WHERE servicio_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY servicio_id ORDER BY fecha_novedad DESC NULLS FIRST, tipo_novedad_id NULLS LAST
) = 1
