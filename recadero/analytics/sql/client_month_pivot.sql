-- uses: client_month_grid
PIVOT (
    SELECT Nombre_Cliente, replace(Mes_Ano, ' ', '_') AS month, Total_Servicios
    FROM client_month_grid WHERE Nombre_Cliente IS NOT NULL
)
ON month IN (
    Enero_2023, Febrero_2023, Marzo_2023, Abril_2023, Mayo_2023, Junio_2023,
    Julio_2023, Agosto_2023, Septiembre_2023, Octubre_2023, Noviembre_2023, Diciembre_2023,
    Enero_2024, Febrero_2024, Marzo_2024, Abril_2024, Mayo_2024, Junio_2024,
    Julio_2024, Agosto_2024, Septiembre_2024, Octubre_2024, Noviembre_2024, Diciembre_2024,
    Enero_2025, Febrero_2025, Marzo_2025, Abril_2025, Mayo_2025, Junio_2025,
    Julio_2025, Agosto_2025, Septiembre_2025, Octubre_2025, Noviembre_2025, Diciembre_2025
)
USING max(Total_Servicios)
