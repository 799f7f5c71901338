-- Units sold in a stock count's month over the stock counted.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, region_id, cantidad FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), sold AS (
  SELECT producto_id, region_id, CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(cantidad) AS ventas
  FROM lines GROUP BY ALL
)
SELECT s.inventario_id, s.region_id, s.producto_id, d.categoria, d.nombre_producto,
       CAST(date_trunc('month', s.fecha_actualizacion) AS DATE) AS mes, s.stock,
       CAST(coalesce(v.ventas, 0) AS BIGINT) AS ventas,
       CASE WHEN s.stock = 0 THEN NULL ELSE coalesce(v.ventas, 0) / s.stock END AS rotacion
FROM stock_snapshots s JOIN drink_products d ON d.producto_id = s.producto_id AND d.marca = 'Norvale'
LEFT JOIN sold v ON v.producto_id = s.producto_id AND v.region_id = s.region_id
                 AND v.mes = CAST(date_trunc('month', s.fecha_actualizacion) AS DATE)
WHERE s.stock IS NOT NULL
