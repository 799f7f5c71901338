-- Reference for credit rule check.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente), r AS (
  SELECT CAST(solicitud_credito AS INTEGER) AS y,
         CASE WHEN coalesce(puntaje_crediticio > 650 AND ingresos_anuales > 30000 AND historial_pagos IN ('good', 'fair')
                            AND deuda_actual < 0.4 * ingresos_anuales, false) THEN 1 ELSE 0 END AS p
  FROM apps WHERE solicitud_credito IS NOT NULL
), c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM r
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT rows, tp, fp, tn, fn, CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS npv
FROM m
