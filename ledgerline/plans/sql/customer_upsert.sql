-- Current customer table: last accepted feed row per customer; city trimmed and upper-cased.
WITH d AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date FROM drink_customers
), acc AS (SELECT * FROM d WHERE file_date IS NOT NULL)
SELECT cliente_id, nombre, email, edad, genero, upper(trim(ciudad)) AS ciudad, fecha_alta, file_name,
       first_file_date, file_date AS last_file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY file_date DESC, file_name DESC, row_in_file DESC) AS rn,
         min(file_date) OVER (PARTITION BY cliente_id) AS first_file_date
  FROM acc
) WHERE rn = 1
