SELECT row_number() OVER (ORDER BY id) AS Estado_Servicio_Key, id AS Orden_Estado,
       nombre AS Nombre_Estado
FROM catalogo WHERE lista = 'estado'
