-- Monthly brand sales report: lines priced by the price row in force, discounted by promotion.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
  FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, ph.precio_base, ph.costo_variable
  FROM lines l LEFT JOIN (
    SELECT l2.venta_id, p.precio_base, p.costo_variable,
           row_number() OVER (PARTITION BY l2.venta_id ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC) AS rn
    FROM lines l2 JOIN price_history p ON p.producto_id = l2.producto_id AND p.fecha_actualizacion <= l2.fecha
  ) ph ON ph.venta_id = l.venta_id AND ph.rn = 1
), brand AS (
  SELECT pr.*, d.nombre_producto, d.categoria, d.marca, d.volumen_ml_base, d.unidades_caja_base,
         pm.descuento_porcentaje, CAST(date_trunc('month', pr.fecha) AS DATE) AS mes
  FROM priced pr JOIN drink_products d ON d.producto_id = pr.producto_id AND d.marca = 'Norvale'
  LEFT JOIN promotions pm ON pm.promocion_id = pr.promocion_id
), cut AS (
  SELECT CAST(date_trunc('month', max(fecha)) AS DATE) AS last_month FROM drink_sales
), agg AS (
  SELECT region_id, categoria, nombre_producto, marca, mes,
         sum(CAST(cantidad AS BIGINT) * volumen_ml_base * unidades_caja_base) / 1e6 AS m3_vendidos,
         count(*) AS tickets,
         CAST(sum(cantidad) AS BIGINT) AS cantidad,
         avg(precio_base) AS precio_promedio,
         sum(precio_base * cantidad) AS ventas_brutas,
         sum(CASE WHEN promocion_id IS NOT NULL THEN precio_base * cantidad * (100 - descuento_porcentaje) / 100.0
                  ELSE precio_base * cantidad END) AS ventas_totales,
         sum(costo_variable * cantidad) AS costos
  FROM brand, cut
  WHERE NOT (mes = cut.last_month AND cut.last_month = DATE '2024-12-01')
  GROUP BY ALL
)
SELECT region_id, categoria, nombre_producto, marca, mes,
       CAST(region_id AS VARCHAR) || '-' || categoria || '-' || nombre_producto AS serie,
       CAST(m3_vendidos AS DOUBLE) AS m3_vendidos, tickets, cantidad, precio_promedio, ventas_brutas, ventas_totales,
       ventas_brutas - ventas_totales AS descuentos,
       CASE WHEN ventas_brutas > 0 THEN 100.0 * (ventas_brutas - ventas_totales) / ventas_brutas ELSE 0 END AS desc_porcentaje,
       costos, ventas_totales - costos AS ganancia_neta,
       CASE WHEN ventas_totales > 0 THEN 100.0 * (ventas_totales - costos) / ventas_totales ELSE 0 END AS margen_ganancia_neta_porcentaje
FROM agg
