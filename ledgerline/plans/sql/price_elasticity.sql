-- Arc price elasticity between each brand product's successive months with sales.
WITH lines AS (
  SELECT DISTINCT ON (venta_id) venta_id, fecha, producto_id, cantidad FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id
), priced AS (
  SELECT l.*, d.nombre_producto,
         (SELECT p.precio_base FROM price_history p
          WHERE p.producto_id = l.producto_id AND p.fecha_actualizacion <= l.fecha
          ORDER BY p.fecha_actualizacion DESC, p.historico_precio_id DESC LIMIT 1) AS precio_base
  FROM lines l JOIN drink_products d ON d.producto_id = l.producto_id AND d.marca = 'Norvale'
), m AS (
  SELECT producto_id, nombre_producto, CAST(date_trunc('month', fecha) AS DATE) AS periodo_fecha,
         avg(precio_base) AS p2, CAST(sum(cantidad) AS BIGINT) AS q2
  FROM priced GROUP BY ALL
), paired AS (
  SELECT *, lag(p2) OVER w AS p1, lag(q2) OVER w AS q1
  FROM m WINDOW w AS (PARTITION BY producto_id ORDER BY periodo_fecha)
), r AS (
  SELECT *, (q1 + q2) / 2.0 AS mq, (p1 + p2) / 2.0 AS mp FROM paired
  WHERE p1 IS NOT NULL AND q1 IS NOT NULL AND p2 IS NOT NULL AND q2 IS NOT NULL
)
SELECT producto_id, nombre_producto, periodo_fecha, p1, q1, p2, q2,
       CASE WHEN mq = 0 THEN NULL ELSE 100.0 * (q2 - q1) / mq END AS porcentaje_cambio_cantidad,
       CASE WHEN mp = 0 THEN NULL ELSE 100.0 * (p2 - p1) / mp END AS porcentaje_cambio_precio,
       CASE WHEN mq = 0 OR mp = 0 OR abs((p2 - p1) / mp) < 0.0001 THEN NULL
            ELSE ((q2 - q1) / mq) / ((p2 - p1) / mp) END AS elasticidad_precio_demanda
FROM r
