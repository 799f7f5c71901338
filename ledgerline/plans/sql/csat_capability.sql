-- Reference for csat capability over the prepared case table.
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
), k AS (
  SELECT year_month, CASE WHEN count(classification) > 0 THEN round(100.0 * count(*) FILTER (WHERE classification = 'PROMOTER') / count(*), 1) END AS csat,
         round(100.0 * count(*) FILTER (WHERE resolved_in_sla = 1) / count(*), 1) AS sla
  FROM cases GROUP BY 1
), m AS (
  SELECT 'csat' AS metric, count(csat) AS months, avg(csat) AS mean, stddev_samp(csat) AS sd, 75.0 AS lsl FROM k
  UNION ALL SELECT 'sla', count(sla), avg(sla), stddev_samp(sla), 90.0 FROM k
)
SELECT metric, months, mean, sd,
       CASE WHEN sd > 0 THEN round((100 - lsl) / (6 * sd), 2) END AS cp,
       CASE WHEN sd > 0 THEN round(least(100 - mean, mean - lsl) / (3 * sd), 2) END AS cpk,
       CASE WHEN sd > 0 THEN round(least(6, greatest(0, 3 * least(100 - mean, mean - lsl) / (3 * sd))), 1) END AS sigma_level
FROM m
