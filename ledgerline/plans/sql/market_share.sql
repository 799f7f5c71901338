-- Each brand's share of gross sales in its category.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, cantidad FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, d.categoria, d.marca,
         (SELECT p.precio_base FROM price_history p
          WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
          ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio_base
  FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id
), agg AS (
  SELECT categoria, marca, sum(cantidad * precio_base) AS ventas_por_marca_categoria FROM priced GROUP BY ALL
)
SELECT categoria, marca, ventas_por_marca_categoria,
       sum(ventas_por_marca_categoria) OVER (PARTITION BY categoria) AS ventas_totales_categoria,
       CASE WHEN sum(ventas_por_marca_categoria) OVER (PARTITION BY categoria) = 0 THEN NULL
            ELSE ventas_por_marca_categoria / sum(ventas_por_marca_categoria) OVER (PARTITION BY categoria) END AS market_share
FROM agg
