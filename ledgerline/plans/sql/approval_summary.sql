-- Reference for approval summary.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente)
SELECT CAST(date_trunc('month', fecha_solicitud) AS DATE) AS fecha_mes, count(*) AS total_solicitudes,
       count(solicitud_credito) AS solicitudes_revisadas, count(*) FILTER (WHERE solicitud_credito = 1) AS solicitudes_aprobadas,
       count(*) FILTER (WHERE solicitud_credito = 0) AS solicitudes_rechazadas,
       count(*) FILTER (WHERE solicitud_credito IS NULL) AS solicitudes_pendientes,
       CASE WHEN count(solicitud_credito) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE solicitud_credito = 1) / count(solicitud_credito) END AS tasa_aprobacion
FROM apps GROUP BY 1
