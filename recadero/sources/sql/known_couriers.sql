-- The couriers who have a person record.
SELECT c.id AS mensajero_id, p.first_name || ' ' || p.last_name AS full_name
FROM clientes_mensajero c JOIN auth_user p ON p.id = c.user_id
