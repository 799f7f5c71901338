-- Descriptive statistics of case measures with bias-corrected skewness and kurtosis.
WITH raw_cases AS (SELECT DISTINCT ON (case_id) * FROM support_cases ORDER BY case_id),
p0 AS (
  SELECT case_id, date, CAST(date_trunc('month', date) AS DATE) AS month_start,
         CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, strftime(date, '%Y-%m') AS year_month,
         lower(trim(channel)) AS channel, classification, issue_classification,
         list_filter(list_transform(string_split(coalesce(group_name_history, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS groups,
         resolution_time_min / 1440.0 AS rtd0, resolved_in_sla AS sla0, first_touch_resolution, aht, talk_time, hold_time,
         wrap_up_time, sentiment_rate, csat_rating_received, trim(translated_comments) AS comment0, lower(sentiment) AS sentiment
  FROM raw_cases
), p1 AS (
  SELECT *, CAST(coalesce(sla0, CASE WHEN rtd0 < 60.0 / 1440.0 THEN 1 ELSE 0 END) AS INTEGER) AS resolved_in_sla FROM p0
), cases AS (
  SELECT case_id, date, month_start, week_start, year_month, channel, classification, issue_classification, groups,
         CAST(len(groups) AS INTEGER) AS total_groups, CAST(len(list_distinct(groups)) AS INTEGER) AS unique_groups,
         groups[-1] AS last_group,
         coalesce(rtd0, CASE WHEN resolved_in_sla = 1 OR classification = 'PROMOTER' THEN 0.5 ELSE 1.0 END) AS resolution_time_day,
         resolved_in_sla, first_touch_resolution, aht, talk_time, hold_time, wrap_up_time, sentiment_rate,
         csat_rating_received, CASE WHEN comment0 = '' OR comment0 = '...' THEN NULL ELSE comment0 END AS comment, sentiment
  FROM p1
)
, l AS (
  SELECT * FROM (SELECT 'csat_rating_received' AS column_name, CAST(csat_rating_received AS DOUBLE) AS v FROM cases UNION ALL SELECT 'sentiment_rate' AS column_name, CAST(sentiment_rate AS DOUBLE) AS v FROM cases UNION ALL SELECT 'resolution_time_day' AS column_name, CAST(resolution_time_day AS DOUBLE) AS v FROM cases UNION ALL SELECT 'aht' AS column_name, CAST(aht AS DOUBLE) AS v FROM cases UNION ALL SELECT 'talk_time' AS column_name, CAST(talk_time AS DOUBLE) AS v FROM cases UNION ALL SELECT 'hold_time' AS column_name, CAST(hold_time AS DOUBLE) AS v FROM cases UNION ALL SELECT 'wrap_up_time' AS column_name, CAST(wrap_up_time AS DOUBLE) AS v FROM cases UNION ALL SELECT 'total_groups' AS column_name, CAST(total_groups AS DOUBLE) AS v FROM cases) WHERE v IS NOT NULL
), m AS (
  SELECT column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
  FROM l GROUP BY 1
), mom AS (
  SELECT l.column_name, avg(power(v - mean, 2)) AS m2, avg(power(v - mean, 3)) AS m3, avg(power(v - mean, 4)) AS m4
  FROM l JOIN m USING (column_name) GROUP BY 1
), tops AS (
  SELECT column_name, list(v ORDER BY c DESC, v) AS top_values FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v) AS rk
    FROM (SELECT column_name, v, count(*) AS c FROM l GROUP BY 1, 2)) WHERE rk <= 5 GROUP BY 1
)
SELECT m.column_name, n AS count, mean, sd, min, q1, median, q3, max,
       CASE WHEN n >= 3 AND m2 > 0 THEN sqrt(n * (n - 1.0)) / (n - 2) * (m3 / power(m2, 1.5)) END AS skewness,
       CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1.0) * (m4 / (m2 * m2) - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurtosis,
       top_values
FROM m JOIN mom USING (column_name) JOIN tops USING (column_name)
