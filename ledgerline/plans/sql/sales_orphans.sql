-- Sale lines whose customer or product is missing from its dimension.
WITH lines AS (SELECT DISTINCT ON (venta_id) * FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id)
SELECT venta_id, cliente_id, producto_id,
       CASE WHEN nc AND np THEN 'both' WHEN nc THEN 'customer' ELSE 'product' END AS reason
FROM (SELECT l.venta_id, l.cliente_id, l.producto_id, l.cliente_id NOT IN (SELECT cliente_id FROM drink_customers) AS nc,
             l.producto_id NOT IN (SELECT producto_id FROM drink_products) AS np FROM lines l)
WHERE nc OR np
