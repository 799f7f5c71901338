-- First/last purchase, tenure in calendar months and recency for every feed customer.
WITH c AS (SELECT DISTINCT cliente_id FROM drink_customers),
s AS (SELECT cliente_id, min(fecha) AS primera_compra, max(fecha) AS ultima_compra FROM drink_sales GROUP BY 1)
SELECT c.cliente_id, s.primera_compra, s.ultima_compra,
       CAST(12 * (2025 - year(s.primera_compra)) + 1 - month(s.primera_compra) AS INTEGER) AS tiempo_cliente_meses,
       CAST(DATE '2025-01-01' - s.ultima_compra AS INTEGER) AS dias_ultima_compra
FROM c LEFT JOIN s USING (cliente_id)
