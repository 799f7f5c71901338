-- Reference for case box stats over the prepared case table.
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
), q AS (
  SELECT channel, quantile_cont(aht, 0.25) AS q1, quantile_cont(aht, 0.5) AS median, quantile_cont(aht, 0.75) AS q3,
         avg(aht) AS mean FROM cases WHERE aht IS NOT NULL GROUP BY 1
)
SELECT q.channel, q1, median, q3, mean,
       (SELECT count(*) FROM cases c WHERE c.channel = q.channel AND c.aht < q1 - 1.5 * (q3 - q1)) AS low_outliers,
       (SELECT count(*) FROM cases c WHERE c.channel = q.channel AND c.aht > q3 + 1.5 * (q3 - q1)) AS high_outliers,
       CASE WHEN abs(mean - median) < 0.1 THEN 'centred' WHEN mean > median THEN 'skewed right' ELSE 'skewed left' END AS shape
FROM q
