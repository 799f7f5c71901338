-- Reference for credit income bins.
WITH apps AS (SELECT DISTINCT ON (id_cliente) * FROM credit_applications ORDER BY id_cliente), x AS (SELECT * FROM apps WHERE ingresos_anuales IS NOT NULL),
b AS (SELECT min(ingresos_anuales) AS lo, (max(ingresos_anuales) - min(ingresos_anuales)) / 6 AS w FROM x),
t AS (SELECT 1 + (ingresos_anuales > lo + w)::INT + (ingresos_anuales > lo + 2 * w)::INT + (ingresos_anuales > lo + 3 * w)::INT
             + (ingresos_anuales > lo + 4 * w)::INT + (ingresos_anuales > lo + 5 * w)::INT AS bin, solicitud_credito AS d FROM x, b),
g AS (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS bin)
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       (SELECT count(*) FROM t WHERE t.bin = g.bin) AS solicitudes,
       (SELECT count(d) FROM t WHERE t.bin = g.bin) AS revisadas,
       (SELECT count(*) FROM t WHERE t.bin = g.bin AND d = 1) AS aprobadas,
       CASE WHEN (SELECT count(d) FROM t WHERE t.bin = g.bin) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM t WHERE t.bin = g.bin AND d = 1) / (SELECT count(d) FROM t WHERE t.bin = g.bin) END AS tasa_aprobacion
FROM g, b
