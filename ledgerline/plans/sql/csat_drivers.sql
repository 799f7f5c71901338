-- Case measures ranked by |correlation| with the CSAT rating.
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
, kept AS (SELECT 'csat_rating_received' AS c FROM cases HAVING min(csat_rating_received) < max(csat_rating_received) UNION ALL SELECT 'sentiment_rate' AS c FROM cases HAVING min(sentiment_rate) < max(sentiment_rate) UNION ALL SELECT 'resolution_time_day' AS c FROM cases HAVING min(resolution_time_day) < max(resolution_time_day) UNION ALL SELECT 'aht' AS c FROM cases HAVING min(aht) < max(aht) UNION ALL SELECT 'talk_time' AS c FROM cases HAVING min(talk_time) < max(talk_time) UNION ALL SELECT 'hold_time' AS c FROM cases HAVING min(hold_time) < max(hold_time) UNION ALL SELECT 'wrap_up_time' AS c FROM cases HAVING min(wrap_up_time) < max(wrap_up_time) UNION ALL SELECT 'total_groups' AS c FROM cases HAVING min(total_groups) < max(total_groups) UNION ALL SELECT 'first_touch_resolution' AS c FROM cases HAVING min(first_touch_resolution) < max(first_touch_resolution) UNION ALL SELECT 'resolved_in_sla' AS c FROM cases HAVING min(resolved_in_sla) < max(resolved_in_sla)),
p AS (SELECT 'csat_rating_received' AS a, 'sentiment_rate' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(sentiment_rate AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'resolution_time_day' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(resolution_time_day AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'aht' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(aht AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'talk_time' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(talk_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'hold_time' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(hold_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'wrap_up_time' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'total_groups' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'first_touch_resolution' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'csat_rating_received' AS a, 'resolved_in_sla' AS b, CAST(csat_rating_received AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'resolution_time_day' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(resolution_time_day AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'aht' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(aht AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'talk_time' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(talk_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'hold_time' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(hold_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'wrap_up_time' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'total_groups' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'first_touch_resolution' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'sentiment_rate' AS a, 'resolved_in_sla' AS b, CAST(sentiment_rate AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'aht' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(aht AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'talk_time' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(talk_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'hold_time' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(hold_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'wrap_up_time' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'total_groups' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'first_touch_resolution' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'resolution_time_day' AS a, 'resolved_in_sla' AS b, CAST(resolution_time_day AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'talk_time' AS b, CAST(aht AS DOUBLE) AS x, CAST(talk_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'hold_time' AS b, CAST(aht AS DOUBLE) AS x, CAST(hold_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'wrap_up_time' AS b, CAST(aht AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'total_groups' AS b, CAST(aht AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'first_touch_resolution' AS b, CAST(aht AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'aht' AS a, 'resolved_in_sla' AS b, CAST(aht AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'talk_time' AS a, 'hold_time' AS b, CAST(talk_time AS DOUBLE) AS x, CAST(hold_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'talk_time' AS a, 'wrap_up_time' AS b, CAST(talk_time AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'talk_time' AS a, 'total_groups' AS b, CAST(talk_time AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'talk_time' AS a, 'first_touch_resolution' AS b, CAST(talk_time AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'talk_time' AS a, 'resolved_in_sla' AS b, CAST(talk_time AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'hold_time' AS a, 'wrap_up_time' AS b, CAST(hold_time AS DOUBLE) AS x, CAST(wrap_up_time AS DOUBLE) AS y FROM cases UNION ALL SELECT 'hold_time' AS a, 'total_groups' AS b, CAST(hold_time AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'hold_time' AS a, 'first_touch_resolution' AS b, CAST(hold_time AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'hold_time' AS a, 'resolved_in_sla' AS b, CAST(hold_time AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'wrap_up_time' AS a, 'total_groups' AS b, CAST(wrap_up_time AS DOUBLE) AS x, CAST(total_groups AS DOUBLE) AS y FROM cases UNION ALL SELECT 'wrap_up_time' AS a, 'first_touch_resolution' AS b, CAST(wrap_up_time AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'wrap_up_time' AS a, 'resolved_in_sla' AS b, CAST(wrap_up_time AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'total_groups' AS a, 'first_touch_resolution' AS b, CAST(total_groups AS DOUBLE) AS x, CAST(first_touch_resolution AS DOUBLE) AS y FROM cases UNION ALL SELECT 'total_groups' AS a, 'resolved_in_sla' AS b, CAST(total_groups AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases UNION ALL SELECT 'first_touch_resolution' AS a, 'resolved_in_sla' AS b, CAST(first_touch_resolution AS DOUBLE) AS x, CAST(resolved_in_sla AS DOUBLE) AS y FROM cases),
r AS (
  SELECT a, b, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r,
         count(*) AS n
  FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND a IN (SELECT c FROM kept) AND b IN (SELECT c FROM kept) GROUP BY 1, 2
), t AS (
  SELECT CASE WHEN a = 'csat_rating_received' THEN b ELSE a END AS feature, r FROM r
  WHERE (a = 'csat_rating_received' OR b = 'csat_rating_received') AND r IS NOT NULL
)
SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank,
       r < 0 AND row_number() OVER (ORDER BY r, feature) <= 2 AS main_cause
FROM t
