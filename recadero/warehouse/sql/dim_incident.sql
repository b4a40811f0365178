SELECT 1::BIGINT AS Novedad_Key, -1::BIGINT AS Novedad_ID_Operacional,
       'Sin Novedad' AS Descripcion_Novedad, 'Ninguna' AS Categoria_Novedad
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY id), id, nombre, 'General'
FROM catalogo WHERE lista = 'tiponovedad'
