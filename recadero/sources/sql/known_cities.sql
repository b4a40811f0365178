-- The cities whose province is listed.
SELECT c.*, p.nombre AS province
FROM ciudad c JOIN catalogo p ON p.lista = 'departamento' AND p.id = c.departamento_id
