-- Rows, distinct keys and repeats per loaded table, plus a total row.
WITH per AS (
  SELECT 'drink_sales' AS table_name, count(*) AS rows, count(DISTINCT venta_id) AS distinct_keys FROM drink_sales
  UNION ALL SELECT 'drink_customers', count(*), count(DISTINCT cliente_id) FROM drink_customers
  UNION ALL SELECT 'support_cases', count(*), count(DISTINCT case_id) FROM support_cases
  UNION ALL SELECT 'credit_applications', count(*), count(DISTINCT id_cliente) FROM credit_applications
  UNION ALL SELECT 'employees', count(*), count(DISTINCT employee_id) FROM employees
  UNION ALL SELECT 'time_entries', count(*), count(DISTINCT entry_id) FROM time_entries
  UNION ALL SELECT 'staff_surveys', count(*), count(DISTINCT survey_id) FROM staff_surveys
  UNION ALL SELECT 'waste_records', count(*), count(DISTINCT ID) FROM waste_records
)
SELECT table_name, rows, distinct_keys, rows - distinct_keys AS repeated FROM per
UNION ALL
SELECT 'ALL', CAST(sum(rows) AS BIGINT), CAST(sum(distinct_keys) AS BIGINT), CAST(sum(rows - distinct_keys) AS BIGINT) FROM per
