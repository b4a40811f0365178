-- uses: services_per_site
SELECT *, (row_number() OVER (PARTITION BY cliente_id ORDER BY Total_Servicios DESC, sede_id))::INT
           AS site_rank
FROM services_per_site QUALIFY site_rank <= 3
