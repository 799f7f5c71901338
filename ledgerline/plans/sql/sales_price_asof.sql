-- Each sale line with the price row in force on its date; lines without one are dropped.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
)
SELECT venta_id, fecha, producto_id, historico_precio_id, fecha_actualizacion, precio_base, costo_variable FROM (
  SELECT l.venta_id, l.fecha, l.producto_id, p.historico_precio_id, p.fecha_actualizacion, p.precio_base, p.costo_variable,
         row_number() OVER (PARTITION BY l.venta_id ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC) AS rn
  FROM lines l JOIN price_history p ON p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
) WHERE rn = 1
