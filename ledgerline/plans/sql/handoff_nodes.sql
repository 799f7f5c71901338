-- Per resolver group: appearances, degree, detractor rate, problem score, node size.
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
, occ AS (
  SELECT unnest(groups) AS g, classification FROM cases
), agg AS (
  SELECT g, count(*) AS occurrences, count(*) FILTER (WHERE classification = 'DETRACTOR') AS det, count(classification) AS cls FROM occ GROUP BY 1
), edges AS (
  SELECT DISTINCT CASE WHEN len(groups) = 1 THEN groups[1] ELSE groups[i] END AS s,
                  CASE WHEN len(groups) = 1 THEN groups[1] ELSE groups[i + 1] END AS d
  FROM cases, LATERAL (SELECT unnest(range(1, greatest(len(groups), 2))) AS i) WHERE len(groups) >= 1
), deg AS (SELECT g, count(*) AS degree FROM (SELECT s AS g FROM edges UNION ALL SELECT d FROM edges) GROUP BY 1)
SELECT agg.g AS group_name, occurrences, coalesce(degree, 0) AS degree,
       round(100.0 * CASE WHEN cls = 0 THEN NULL ELSE det / cls END, 1) AS detractor_rate,
       CASE WHEN cls = 0 THEN NULL ELSE det / cls END * occurrences AS problem_score,
       CASE WHEN max(occurrences) OVER () = min(occurrences) OVER () THEN 20.0
            ELSE 20 + 80.0 * (occurrences - min(occurrences) OVER ()) / (max(occurrences) OVER () - min(occurrences) OVER ()) END AS node_size
FROM agg LEFT JOIN deg USING (g)
