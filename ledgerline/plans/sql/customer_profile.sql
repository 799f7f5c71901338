-- Per-customer purchase profile of the brand's lines (rounded line revenue and margin first).
WITH lines AS (
  SELECT DISTINCT ON (venta_id) * FROM drink_sales
  ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, d.categoria,
         (SELECT p.precio_base FROM price_history p WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
          ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio_base,
         (SELECT p.costo_variable FROM price_history p WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
          ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS costo_variable,
         CASE WHEN l.promocion_id IS NOT NULL THEN pm.descuento_porcentaje ELSE 0 END AS disc
  FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id AND d.marca = 'Norvale'
  LEFT JOIN promotions pm ON pm.promocion_id = l.promocion_id
), r AS (
  SELECT *, round(precio_base * cantidad * (100 - disc) / 100.0, 2) AS rev FROM priced
), m AS (
  SELECT *, CASE WHEN rev = 0 OR rev IS NULL THEN NULL ELSE round(100.0 * (rev - costo_variable * cantidad) / rev, 1) END AS margin
  FROM r
), a AS (
  SELECT cliente_id, count(*) AS tickets_totales, count(DISTINCT date_trunc('month', fecha)) AS months,
         CAST(sum(cantidad) AS BIGINT) AS total_cantidades, avg(disc) AS promedio_descuentos_totales,
         sum(rev) AS total_facturado, avg(margin) AS promedio_margen_total,
         count(DISTINCT canal_id) AS numero_canales_distintos, count(DISTINCT producto_id) AS numero_productos_distintos,
         count(DISTINCT categoria) AS numero_categorias_distintas, min(fecha) AS f0, max(fecha) AS f1,
         count(*) FILTER (WHERE disc > 0) AS discounted
  FROM m GROUP BY 1
), fav AS (
  SELECT cliente_id,
    (SELECT canal_id FROM m x WHERE x.cliente_id = a.cliente_id GROUP BY canal_id ORDER BY count(*) DESC, canal_id LIMIT 1) AS canal_mas_frecuente,
    (SELECT producto_id FROM m x WHERE x.cliente_id = a.cliente_id GROUP BY producto_id ORDER BY count(*) DESC, producto_id LIMIT 1) AS producto_mas_frecuente,
    (SELECT categoria FROM m x WHERE x.cliente_id = a.cliente_id GROUP BY categoria ORDER BY count(*) DESC, categoria LIMIT 1) AS categoria_mas_frecuente
  FROM a
)
SELECT a.cliente_id, tickets_totales, tickets_totales / months AS promedio_tickets_por_mes, total_cantidades,
       total_cantidades / months AS promedio_cantidades_por_mes, promedio_descuentos_totales, total_facturado,
       total_facturado / months AS total_facturado_promedio_por_mes, promedio_margen_total,
       canal_mas_frecuente, producto_mas_frecuente, categoria_mas_frecuente,
       numero_canales_distintos, numero_productos_distintos, numero_categorias_distintas,
       CASE WHEN tickets_totales > 1 THEN (f1 - f0) / (tickets_totales - 1) END AS frecuencia_compra_dias,
       100.0 * discounted / tickets_totales AS porcentaje_transacciones_con_descuento
FROM a JOIN fav USING (cliente_id)
