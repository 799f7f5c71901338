-- Counts of one people load into empty tables: rows read, duplicates, orphans, inserted.
WITH e AS (SELECT count(*) AS r, count(DISTINCT employee_id) AS k FROM employees),
t AS (SELECT count(*) AS r, count(DISTINCT entry_id) AS k,
             count(DISTINCT entry_id) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employees)) AS o
      FROM time_entries),
s AS (SELECT count(*) AS r, count(DISTINCT survey_id) AS k,
             count(DISTINCT survey_id) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employees)) AS o
      FROM staff_surveys)
SELECT 'employees' AS table_name, r AS rows_read, r - k AS duplicates, 0 AS orphans, k AS inserted FROM e
UNION ALL SELECT 'time_entries', r, r - k, o, k - o FROM t
UNION ALL SELECT 'staff_surveys', r, r - k, o, k - o FROM s
