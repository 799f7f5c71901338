-- Reference for attendance rates.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries ORDER BY entry_id),
k AS (SELECT * FROM e WHERE employee_id IN (SELECT employee_id FROM employees)),
g AS (
  SELECT shift_type, count(*) FILTER (WHERE isodow(work_date) <= 5) AS weekday_records,
         count(*) FILTER (WHERE isodow(work_date) <= 5 AND hours_worked = 0 AND overtime_hours = 0) AS absences,
         count(*) AS n, count(*) FILTER (WHERE overtime_hours > 0) AS ot
  FROM k GROUP BY GROUPING SETS ((shift_type), ())
)
SELECT coalesce(shift_type, 'ALL') AS shift_type, weekday_records, absences,
       CASE WHEN weekday_records = 0 THEN 0.0 ELSE round(100.0 * absences / weekday_records, 2) END AS absenteeism_pct,
       CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * ot / n, 2) END AS overtime_pct
FROM g
