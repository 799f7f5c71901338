-- Reference for credit band rates.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente), b AS (
  SELECT solicitud_credito AS d,
    CASE WHEN edad < 18 THEN '0: <18' WHEN edad < 30 THEN 'A: 18-29' WHEN edad < 40 THEN 'B: 30-39'
         WHEN edad < 50 THEN 'C: 40-49' WHEN edad < 60 THEN 'D: 50-59' WHEN edad >= 60 THEN 'E: 60+' END AS edad,
    CASE WHEN puntaje_crediticio >= 300 AND puntaje_crediticio < 500 THEN '1: Muy Bajo (300-499)'
         WHEN puntaje_crediticio >= 500 AND puntaje_crediticio < 600 THEN '2: Bajo (500-599)'
         WHEN puntaje_crediticio >= 600 AND puntaje_crediticio < 650 THEN '3: Medio Bajo (600-649)'
         WHEN puntaje_crediticio >= 650 AND puntaje_crediticio < 700 THEN '4: Medio Alto (650-699)'
         WHEN puntaje_crediticio >= 700 AND puntaje_crediticio < 750 THEN '5: Alto (700-749)'
         WHEN puntaje_crediticio >= 750 AND puntaje_crediticio <= 850 THEN '6: Muy Alto (750-850)' END AS puntaje,
    CASE WHEN ingresos_anuales >= 0 AND ingresos_anuales < 20000 THEN '1: Muy Bajo (0-19,999)'
         WHEN ingresos_anuales >= 20000 AND ingresos_anuales < 40000 THEN '2: Bajo (20,000-39,999)'
         WHEN ingresos_anuales >= 40000 AND ingresos_anuales < 60000 THEN '3: Medio Bajo (40,000-59,999)'
         WHEN ingresos_anuales >= 60000 AND ingresos_anuales < 80000 THEN '4: Medio Alto (60,000-79,999)'
         WHEN ingresos_anuales >= 80000 AND ingresos_anuales < 100000 THEN '5: Alto (80,000-99,999)'
         WHEN ingresos_anuales >= 100000 THEN '6: Muy Alto (100,000+)' END AS ingresos
  FROM apps WHERE solicitud_credito IS NOT NULL
), l AS (
  SELECT d, 'edad' AS dimension, edad AS band FROM b UNION ALL SELECT d, 'puntaje', puntaje FROM b
  UNION ALL SELECT d, 'ingresos', ingresos FROM b UNION ALL SELECT d, 'puntaje_ingresos', puntaje || ' | ' || ingresos FROM b
)
SELECT dimension, band, count(*) AS revisadas, count(*) FILTER (WHERE d = 1) AS aprobadas,
       100.0 * count(*) FILTER (WHERE d = 1) / count(*) AS tasa_aprobacion
FROM l WHERE band IS NOT NULL GROUP BY 1, 2
