-- Reference for headcount.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries ORDER BY entry_id),
te AS (SELECT employee_id, round(avg(CAST(hours_worked AS DOUBLE)), 2) AS h, round(avg(CAST(overtime_hours AS DOUBLE)), 2) AS o, count(*) AS n
       FROM e WHERE employee_id IN (SELECT employee_id FROM employees) GROUP BY 1),
sv AS (SELECT employee_id, round(avg(CAST(satisfaction_score AS DOUBLE)), 2) AS s, count(*) AS n FROM staff_surveys GROUP BY 1)
SELECT x.employee_id, x.department, x.status, CASE WHEN lower(trim(x.status)) = 'terminated' THEN 1 ELSE 0 END AS turnover,
       te.h AS avg_hours_worked, te.o AS avg_overtime_hours, sv.s AS avg_satisfaction_score,
       coalesce(te.n, 0) AS entries, coalesce(sv.n, 0) AS surveys
FROM employees x LEFT JOIN te USING (employee_id) LEFT JOIN sv USING (employee_id)
