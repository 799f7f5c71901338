-- Curated sales after one load: valid lines only, the first delivery of each sale.
WITH valid AS (
  SELECT * FROM drink_sales
  WHERE cantidad IS NOT NULL AND cantidad >= 0 AND producto_id IN (SELECT producto_id FROM drink_products)
)
SELECT DISTINCT ON (venta_id) venta_id, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id, loaded_at
FROM valid ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
