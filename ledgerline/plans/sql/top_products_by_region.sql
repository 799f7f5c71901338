-- Five products with the highest net sales per region.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, cantidad, region_id, promocion_id FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, pm.descuento_porcentaje,
         (SELECT p.precio_base FROM price_history p
          WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
          ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio_base
  FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id
  LEFT JOIN promotions pm ON pm.promocion_id = l.promocion_id
), agg AS (
  SELECT region_id, producto_id,
         sum(CASE WHEN promocion_id IS NOT NULL THEN precio_base * cantidad * (100 - descuento_porcentaje) / 100.0
                  ELSE precio_base * cantidad END) AS ventas_totales
  FROM priced GROUP BY ALL
)
SELECT region_id, CAST(rank AS INTEGER) AS rank, producto_id, ventas_totales FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ventas_totales DESC, producto_id) AS rank
  FROM agg WHERE ventas_totales IS NOT NULL
) WHERE rank <= 5
