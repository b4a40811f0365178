-- uses: active_services
SELECT destination_id AS ciudad_id,
       trim(regexp_replace(lower(direccion), ' +', ' ', 'g'), ' ') AS address,
       count(*) AS approx_services, (sum(count(*)) OVER ())::BIGINT AS total_services
FROM active_services WHERE destination_id IS NOT NULL AND address <> ''
GROUP BY 1, 2
QUALIFY approx_services >= 0.0015 * total_services
