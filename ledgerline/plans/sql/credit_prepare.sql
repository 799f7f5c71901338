-- Reference for credit prepare.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente)
SELECT *, CASE WHEN solicitud_credito = 1 THEN 'approved' WHEN solicitud_credito = 0 THEN 'rejected'
               WHEN solicitud_credito IS NULL THEN 'pending' END AS estado,
       CAST(date_trunc('month', fecha_solicitud) AS DATE) AS inicio_mes,
       CAST(date_trunc('week', fecha_solicitud) AS DATE) AS inicio_semana
FROM apps
