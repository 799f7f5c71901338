-- Brand purchases per customer known to the feed.
WITH lines AS (SELECT DISTINCT ON (venta_id) * FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id)
SELECT s.cliente_id, count(DISTINCT s.venta_id) AS frecuencia_compra
FROM lines s JOIN drink_products d ON d.producto_id = s.producto_id AND d.marca = 'Norvale'
WHERE s.cliente_id IN (SELECT cliente_id FROM drink_customers)
GROUP BY s.cliente_id
