-- Rows of the customer drop file(s) with the greatest date in the name.
WITH d AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date FROM drink_customers
)
SELECT * FROM d WHERE file_date = (SELECT max(file_date) FROM d)
