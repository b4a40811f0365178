-- uses: client_month_grid
SELECT count(DISTINCT Nombre_Cliente) AS clientes_totales, count(DISTINCT Mes_Ano) AS meses_totales,
       count(*) AS celdas_totales, count(*) FILTER (Total_Servicios > 0) AS celdas_con_datos,
       avg(if(Total_Servicios > 0, 100, 0)) AS densidad_datos
FROM client_month_grid WHERE Nombre_Cliente IS NOT NULL
