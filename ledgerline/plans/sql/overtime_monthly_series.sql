-- Monthly overtime per department: weekly totals summed by month, gaps as 0, MAD outliers removed, gaps interpolated.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries ORDER BY entry_id),
w AS (
  SELECT CAST(e.work_date - CAST(dayofweek(e.work_date) AS INTEGER) AS DATE) AS week_start, x.department,
         CAST(sum(e.overtime_hours) AS DOUBLE) AS t
  FROM e JOIN employees x USING (employee_id) GROUP BY 1, 2
), m AS (SELECT department, CAST(date_trunc('month', week_start) AS DATE) AS month_start, sum(t) AS t FROM w GROUP BY 1, 2),
b AS (SELECT department, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY 1),
g AS (SELECT department, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b),
s AS (SELECT g.department, g.month_start, coalesce(m.t, 0.0) AS total_overtime FROM g LEFT JOIN m USING (department, month_start)),
med AS (SELECT department, quantile_cont(total_overtime, 0.5) AS md FROM s GROUP BY 1),
dev AS (SELECT s.*, abs(total_overtime - md) AS dv FROM s JOIN med USING (department)),
mad AS (SELECT department, quantile_cont(dv, 0.5) AS mad FROM dev GROUP BY 1),
c AS (
  SELECT dev.department, month_start, total_overtime, CASE WHEN dv <= 3 * mad THEN total_overtime END AS v,
         row_number() OVER (PARTITION BY dev.department ORDER BY month_start) AS pos
  FROM dev JOIN mad USING (department)
), n AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY department ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY department ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(v IGNORE NULLS) OVER (PARTITION BY department ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY department ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM c
)
SELECT department, month_start, total_overtime,
       CASE WHEN v IS NOT NULL THEN v WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS cleaned
FROM n
