SELECT row_number() OVER (ORDER BY day) AS Fecha_Key, day::DATE AS Fecha_Completa,
       year(day)::INT AS Ano, quarter(day)::INT AS Trimestre, month(day)::INT AS Numero_Mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(day)] AS Nombre_Mes,
       day(day)::INT AS Numero_Dia_Mes, isodow(day)::INT AS Numero_Dia_Semana,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(day)]
           AS Nombre_Dia_Semana,
       isodow(day) > 5 AS Es_Fin_Semana
FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(day)
