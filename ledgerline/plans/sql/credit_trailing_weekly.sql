-- Reference for credit trailing weekly.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente), s AS (SELECT CAST(date_trunc('month', max(fecha_solicitud)) - INTERVAL 17 MONTH AS DATE) AS start FROM apps)
SELECT CAST(date_trunc('week', fecha_solicitud) AS DATE) AS inicio_semana, count(*) AS total, count(solicitud_credito) AS revisadas,
       count(*) FILTER (WHERE solicitud_credito = 1) AS aprobadas, count(*) FILTER (WHERE solicitud_credito IS NULL) AS pendientes,
       CASE WHEN count(solicitud_credito) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE solicitud_credito = 1) / count(solicitud_credito) END AS tasa_aprobacion
FROM apps, s WHERE fecha_solicitud >= s.start GROUP BY 1
