-- Share of workplace issues among negative and neutral staff responses that have tokens.
WITH c AS (
  SELECT CASE WHEN satisfaction_score <= 2 THEN 'negative' WHEN satisfaction_score = 3 THEN 'neutral' END AS class,
         list_filter(regexp_split_to_array(lower(response), '[^\p{L}]+'),
           lambda x: x <> '' AND NOT list_contains(['a','an','and','the','to','of','is','was','it','i','my','y','el','la','de','que','en'], x)) AS tokens
  FROM staff_surveys WHERE response IS NOT NULL
), h AS (
  SELECT class, [len(list_intersect(list_distinct(tokens), ['overtime','workload','exhausting','horarios'])),
                 len(list_intersect(list_distinct(tokens), ['salary','pay'])),
                 len(list_intersect(list_distinct(tokens), ['manager','supervisor','ignores'])),
                 len(list_intersect(list_distinct(tokens), ['parking','comedor']))] AS hits
  FROM c WHERE class IS NOT NULL AND len(tokens) > 0
), t AS (
  SELECT class, CASE WHEN list_max(hits) = 0 THEN 'other'
                     ELSE ['workload','pay','management','facilities'][list_position(hits, list_max(hits))] END AS issue
  FROM h
)
SELECT class, issue, count(*) AS responses, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY class) AS share_pct
FROM t GROUP BY 1, 2
