-- Gross brand sales over distinct tickets per region and channel.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, cantidad, canal_id, region_id
  FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, (SELECT p.precio_base FROM price_history p
               WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
               ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio_base
  FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id AND d.marca = 'Norvale'
)
SELECT region_id, canal_id, sum(cantidad * precio_base) / count(*) AS ticket_promedio
FROM priced GROUP BY region_id, canal_id
