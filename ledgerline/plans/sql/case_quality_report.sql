-- Per-column data-quality profile of the raw case table.
WITH q AS (
SELECT 'case_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE case_id IS NULL) AS missing, count(*) FILTER (WHERE case_id IS NOT NULL AND trim(case_id) = '') AS blank, 0 AS zero, count(DISTINCT case_id) AS distinct_values FROM support_cases
UNION ALL SELECT 'date' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS missing, 0 AS blank, 0 AS zero, count(DISTINCT date) AS distinct_values FROM support_cases
UNION ALL SELECT 'channel' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE channel IS NULL) AS missing, count(*) FILTER (WHERE channel IS NOT NULL AND trim(channel) = '') AS blank, 0 AS zero, count(DISTINCT channel) AS distinct_values FROM support_cases
UNION ALL SELECT 'classification' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE classification IS NULL) AS missing, count(*) FILTER (WHERE classification IS NOT NULL AND trim(classification) = '') AS blank, 0 AS zero, count(DISTINCT classification) AS distinct_values FROM support_cases
UNION ALL SELECT 'issue_classification' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE issue_classification IS NULL) AS missing, count(*) FILTER (WHERE issue_classification IS NOT NULL AND trim(issue_classification) = '') AS blank, 0 AS zero, count(DISTINCT issue_classification) AS distinct_values FROM support_cases
UNION ALL SELECT 'group_name_history' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE group_name_history IS NULL) AS missing, count(*) FILTER (WHERE group_name_history IS NOT NULL AND trim(group_name_history) = '') AS blank, 0 AS zero, count(DISTINCT group_name_history) AS distinct_values FROM support_cases
UNION ALL SELECT 'resolution_time_min' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE resolution_time_min IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE resolution_time_min = 0) AS zero, count(DISTINCT resolution_time_min) AS distinct_values FROM support_cases
UNION ALL SELECT 'resolved_in_sla' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE resolved_in_sla IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE resolved_in_sla = 0) AS zero, count(DISTINCT resolved_in_sla) AS distinct_values FROM support_cases
UNION ALL SELECT 'first_touch_resolution' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE first_touch_resolution IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE first_touch_resolution = 0) AS zero, count(DISTINCT first_touch_resolution) AS distinct_values FROM support_cases
UNION ALL SELECT 'aht' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE aht IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE aht = 0) AS zero, count(DISTINCT aht) AS distinct_values FROM support_cases
UNION ALL SELECT 'talk_time' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE talk_time IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE talk_time = 0) AS zero, count(DISTINCT talk_time) AS distinct_values FROM support_cases
UNION ALL SELECT 'hold_time' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE hold_time IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE hold_time = 0) AS zero, count(DISTINCT hold_time) AS distinct_values FROM support_cases
UNION ALL SELECT 'wrap_up_time' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE wrap_up_time IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE wrap_up_time = 0) AS zero, count(DISTINCT wrap_up_time) AS distinct_values FROM support_cases
UNION ALL SELECT 'sentiment_rate' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE sentiment_rate IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE sentiment_rate = 0) AS zero, count(DISTINCT sentiment_rate) AS distinct_values FROM support_cases
UNION ALL SELECT 'csat_rating_received' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) FILTER (WHERE csat_rating_received IS NULL) AS missing, 0 AS blank, count(*) FILTER (WHERE csat_rating_received = 0) AS zero, count(DISTINCT csat_rating_received) AS distinct_values FROM support_cases
UNION ALL SELECT 'translated_comments' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE translated_comments IS NULL) AS missing, count(*) FILTER (WHERE translated_comments IS NOT NULL AND trim(translated_comments) = '') AS blank, 0 AS zero, count(DISTINCT translated_comments) AS distinct_values FROM support_cases
UNION ALL SELECT 'sentiment' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE sentiment IS NULL) AS missing, count(*) FILTER (WHERE sentiment IS NOT NULL AND trim(sentiment) = '') AS blank, 0 AS zero, count(DISTINCT sentiment) AS distinct_values FROM support_cases
)
SELECT column_name, data_type, rows, missing, 100.0 * missing / rows AS missing_pct, CAST(blank AS BIGINT) AS blank,
       100.0 * blank / rows AS blank_pct, CAST(zero AS BIGINT) AS zero, 100.0 * zero / rows AS zero_pct, distinct_values
FROM q
