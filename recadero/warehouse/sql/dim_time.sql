SELECT n + 1 AS Hora_Key, printf('%02d:%02d:00', n // 60, n % 60) AS Hora_Completa,
       (n // 60)::INT AS Hora_Del_Dia, (n % 60)::INT AS Minuto_De_La_Hora,
       ['Madrugada', 'Mañana', 'Tarde', 'Noche'][n // 360 + 1] AS Franja_Horaria
FROM range(1440) minutes(n)
