-- Stock-turnover features: every count paired with every line of its product and region.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, region_id, cantidad FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), pairs AS (
  SELECT s.producto_id, s.region_id, s.stock, s.inventario_id, month(l.fecha) AS mes, l.cantidad, l.venta_id
  FROM stock_snapshots s LEFT JOIN lines l ON l.producto_id = s.producto_id AND l.region_id = s.region_id
)
SELECT producto_id, region_id, stock, CAST(mes AS INTEGER) AS mes,
       CASE WHEN stock IS NULL OR stock = 0 THEN NULL ELSE sum(cantidad) / stock END AS rotacion,
       avg(cantidad) AS ventas_historicas
FROM pairs GROUP BY producto_id, region_id, stock, mes
