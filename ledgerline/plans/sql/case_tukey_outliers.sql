-- Reference for case tukey outliers over the prepared case table.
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
), f AS (
  SELECT quantile_cont(aht, 0.25) a1, quantile_cont(aht, 0.75) a3, quantile_cont(talk_time, 0.25) t1,
         quantile_cont(talk_time, 0.75) t3, quantile_cont(hold_time, 0.25) h1, quantile_cont(hold_time, 0.75) h3,
         quantile_cont(wrap_up_time, 0.25) w1, quantile_cont(wrap_up_time, 0.75) w3,
         quantile_cont(resolution_time_day, 0.25) r1, quantile_cont(resolution_time_day, 0.75) r3 FROM cases
), flags AS (
  SELECT case_id,
    coalesce(aht > a3 + 1.5 * (a3 - a1), false)::INT + coalesce(talk_time > t3 + 1.5 * (t3 - t1), false)::INT
    + coalesce(hold_time > h3 + 1.5 * (h3 - h1), false)::INT + coalesce(wrap_up_time > w3 + 1.5 * (w3 - w1), false)::INT
    + coalesce(resolution_time_day > r3 + 1.5 * (r3 - r1), false)::INT AS up,
    coalesce(aht < a1 - 1.5 * (a3 - a1), false)::INT + coalesce(talk_time < t1 - 1.5 * (t3 - t1), false)::INT
    + coalesce(hold_time < h1 - 1.5 * (h3 - h1), false)::INT + coalesce(wrap_up_time < w1 - 1.5 * (w3 - w1), false)::INT
    + coalesce(resolution_time_day < r1 - 1.5 * (r3 - r1), false)::INT AS low
  FROM cases, f
)
SELECT case_id, CASE WHEN up > 0 THEN 'upper' ELSE 'lower' END AS outlier_type, CAST(up + low AS INTEGER) AS columns_flagged
FROM flags WHERE up + low > 0
