-- Calendar table over the span of sale and stock dates.
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (SELECT fecha AS d FROM drink_sales UNION ALL
                                          SELECT fecha_actualizacion FROM stock_snapshots)
), days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start_sunday,
       CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start_monday,
       strftime(day, '%Y-%m') AS year_month, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(isodow(day) AS INTEGER) AS weekday, dayname(day) AS day_name, isodow(day) <= 5 AS is_workday
FROM days
