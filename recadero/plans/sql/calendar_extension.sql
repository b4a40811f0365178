-- uses: dim_date, linked_events
WITH days AS (
    SELECT day::DATE AS day, year(day) NOT BETWEEN 2023 AND 2025 AS is_added
    FROM generate_series(DATE '2022-12-01', DATE '2026-12-31', INTERVAL 1 DAY) days(day))
SELECT row_number() OVER (ORDER BY is_added, day) AS Fecha_Key, day AS Fecha_Completa,
       year(day)::INT AS Ano, quarter(day)::INT AS Trimestre, Numero_Mes, Nombre_Mes,
       day(day)::INT AS Numero_Dia_Mes, Numero_Dia_Semana, Nombre_Dia_Semana, Es_Fin_Semana,
       (SELECT count(*) FROM linked_events WHERE fecha = day) AS fact_rows,
       (SELECT count(DISTINCT servicio_id) FROM linked_events WHERE fecha = day) AS services
FROM days
JOIN (SELECT DISTINCT Numero_Mes, Nombre_Mes FROM dim_date) ON Numero_Mes = month(day)
JOIN (SELECT DISTINCT Numero_Dia_Semana, Nombre_Dia_Semana, Es_Fin_Semana FROM dim_date)
    ON Numero_Dia_Semana = isodow(day)
