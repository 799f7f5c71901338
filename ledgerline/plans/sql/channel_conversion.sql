-- Share of all feed customers who bought the brand, per channel and current city.
WITH d AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date FROM drink_customers
), cities AS (
  SELECT cliente_id, upper(trim(ciudad)) AS ciudad FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY file_date DESC, file_name DESC, row_in_file DESC) AS rn
    FROM d WHERE file_date IS NOT NULL) WHERE rn = 1
), buyers AS (
  SELECT DISTINCT s.canal_id, s.cliente_id FROM (SELECT DISTINCT ON (venta_id) * FROM drink_sales ORDER BY venta_id, loaded_at, fecha, cliente_id, producto_id, cantidad, canal_id, region_id, promocion_id) s
  JOIN drink_products p ON p.producto_id = s.producto_id AND p.marca = 'Norvale'
)
SELECT b.canal_id, 'Norvale' AS marca, c.ciudad, count(*) AS clientes_facturados,
       count(*) / (SELECT count(DISTINCT cliente_id) FROM drink_customers) AS tasa_conversion
FROM buyers b LEFT JOIN cities c USING (cliente_id)
GROUP BY b.canal_id, c.ciudad
