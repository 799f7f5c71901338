-- Reference for weekly overtime.
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries ORDER BY entry_id)
SELECT CAST(e.work_date - CAST(dayofweek(e.work_date) AS INTEGER) AS DATE) AS week_start, x.department,
       CAST(sum(e.overtime_hours) AS DOUBLE) AS total_overtime
FROM e JOIN employees x USING (employee_id) GROUP BY 1, 2
