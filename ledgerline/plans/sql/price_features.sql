-- One training row per known-product sale line.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, cantidad FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
)
SELECT l.venta_id, l.producto_id,
       (SELECT p.precio_base FROM price_history p
        WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
        ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio,
       d.categoria, d.marca, CASE WHEN l.cantidad > 0 THEN 1 ELSE 0 END AS compra, CAST(month(l.fecha) AS INTEGER) AS mes
FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id
