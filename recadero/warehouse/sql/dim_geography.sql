-- uses: known_cities
SELECT row_number() OVER (ORDER BY ciudad_id) AS Geografia_Key, ciudad_id AS Ciudad_ID_Operacional,
       nombre AS Ciudad, province AS Departamento, 'Colombia' AS Pais
FROM known_cities
