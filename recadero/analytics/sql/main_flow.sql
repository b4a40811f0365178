SELECT * FROM (
    VALUES (1, 'Iniciado'), (2, 'Con mensajero asignado'), (3, 'Recogido en origen'),
           (4, 'Entregado en Destino'), (5, 'Terminado completo')
) flow(position, state_name)
