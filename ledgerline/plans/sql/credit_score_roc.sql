-- Reference for credit score roc.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente), r AS (SELECT puntaje_crediticio AS s, CAST(solicitud_credito AS INTEGER) AS y FROM apps WHERE solicitud_credito IS NOT NULL),
t AS (SELECT DISTINCT s AS threshold FROM r),
c AS (
  SELECT threshold, (SELECT count(*) FROM r WHERE s >= threshold AND y = 1) AS tp, (SELECT count(*) FROM r WHERE s >= threshold AND y = 0) AS fp,
         (SELECT count(*) FROM r WHERE s < threshold AND y = 0) AS tn, (SELECT count(*) FROM r WHERE s < threshold AND y = 1) AS fn FROM t
), auc AS (
  SELECT (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
          FROM r a, r b WHERE a.y = 1 AND b.y = 0) / ((SELECT count(*) FROM r WHERE y = 1) * (SELECT count(*) FROM r WHERE y = 0)) AS auc
)
SELECT CAST(threshold AS INTEGER) AS threshold, tp, fp, tn, fn, tp / (tp + fn) AS tpr, fp / (fp + tn) AS fpr,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision, auc.auc
FROM c, auc
