-- Reference for credit validation report.
WITH a AS (SELECT * FROM credit_applications), n AS (SELECT count(*) AS rows FROM a)
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations, rows FROM (
  SELECT 'not_null' AS rule, 'id_cliente' AS column_name, count(*) FILTER (WHERE id_cliente IS NULL) AS violations FROM a
  UNION ALL SELECT 'not_null', 'edad', count(*) FILTER (WHERE edad IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'ingresos_anuales', count(*) FILTER (WHERE ingresos_anuales IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'puntaje_crediticio', count(*) FILTER (WHERE puntaje_crediticio IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'historial_pagos', count(*) FILTER (WHERE historial_pagos IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'deuda_actual', count(*) FILTER (WHERE deuda_actual IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'antiguedad_laboral', count(*) FILTER (WHERE antiguedad_laboral IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'estado_civil', count(*) FILTER (WHERE estado_civil IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'numero_dependientes', count(*) FILTER (WHERE numero_dependientes IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'tipo_empleo', count(*) FILTER (WHERE tipo_empleo IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'fecha_solicitud', count(*) FILTER (WHERE fecha_solicitud IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'solicitud_credito', count(*) FILTER (WHERE solicitud_credito IS NULL) FROM a
  UNION ALL SELECT 'range', 'edad', count(*) FILTER (WHERE edad < 18 OR edad > 80) FROM a
  UNION ALL SELECT 'range', 'puntaje_crediticio', count(*) FILTER (WHERE puntaje_crediticio < 300 OR puntaje_crediticio > 850) FROM a
  UNION ALL SELECT 'non_negative', 'ingresos_anuales', count(*) FILTER (WHERE ingresos_anuales < 0) FROM a
  UNION ALL SELECT 'non_negative', 'deuda_actual', count(*) FILTER (WHERE deuda_actual < 0) FROM a
  UNION ALL SELECT 'domain', 'historial_pagos', count(*) FILTER (WHERE historial_pagos NOT IN ('good', 'fair', 'poor')) FROM a
  UNION ALL SELECT 'domain', 'estado_civil', count(*) FILTER (WHERE estado_civil NOT IN ('single', 'married', 'divorced', 'widowed')) FROM a
  UNION ALL SELECT 'domain', 'tipo_empleo', count(*) FILTER (WHERE tipo_empleo NOT IN ('salaried', 'self-employed', 'contractor', 'unemployed')) FROM a
  UNION ALL SELECT 'domain', 'solicitud_credito', count(*) FILTER (WHERE solicitud_credito NOT IN (0, 1)) FROM a
  UNION ALL SELECT 'unique', 'id_cliente', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM a GROUP BY id_cliente HAVING count(*) > 1)
), n
