-- Promotions active per day (both ends inclusive) and their mean discount.
SELECT CAST(d.dia AS DATE) AS dia, count(*) AS promociones_activas, avg(descuento_porcentaje) AS descuento_promedio
FROM promotions p, LATERAL (SELECT unnest(generate_series(p.fecha_inicio, p.fecha_fin, INTERVAL 1 DAY)) AS dia) d
WHERE p.fecha_fin >= p.fecha_inicio
GROUP BY 1
