SELECT row_number() OVER (ORDER BY id) AS Urgencia_Servicio_Key, id AS Urgencia_ID_Operacional,
       nombre AS Descripcion_Urgencia,
       CASE WHEN regexp_matches(lower(nombre), 'urgente|urgencia|vital') THEN 'Alta'
            WHEN regexp_matches(lower(nombre), 'normal|2-3|comercial|clínico|clinico') THEN 'Media'
            ELSE 'Baja' END AS Categoria_Urgencia
FROM catalogo WHERE lista = 'tiposervicio'
