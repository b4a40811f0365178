SELECT row_number() OVER (ORDER BY cliente_id) AS Cliente_Key, cliente_id AS Cliente_ID_Operacional,
       nombre AS Nombre_Cliente, sector AS Industria_Cliente
FROM cliente
