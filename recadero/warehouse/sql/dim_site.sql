-- uses: dim_client, dim_geography
SELECT row_number() OVER (ORDER BY sede_id) AS Sede_Key, sede_id AS Sede_ID_Operacional,
       nombre AS Nombre_Sede, Cliente_Key, direccion AS Direccion_Sede,
       coalesce(Geografia_Key, -1) AS Geografia_Key
FROM sede
LEFT JOIN dim_client ON Cliente_ID_Operacional = cliente_id
LEFT JOIN dim_geography ON Ciudad_ID_Operacional = ciudad_id
