WITH RECURSIVE {{_current}}, {{_fact}},
m AS (
  SELECT strftime(authored_ts AT TIME ZONE 'Europe/Zurich', '%Y-%m') AS month, count(*) AS n,
         count(*) FILTER (WHERE numeric_value >= 9) AS promoters,
         count(*) FILTER (WHERE numeric_value <= 6) AS detractors
  FROM fact WHERE item_linkid = 'ppnq-q9' AND answer_ordinal = 1 AND numeric_value IS NOT NULL AND authored_ts IS NOT NULL
  GROUP BY 1
)
SELECT month, n, promoters, detractors, 100.0 * (promoters - detractors) / n AS nps,
       100.0 * (promoters - detractors) / n - lag(100.0 * (promoters - detractors) / n) OVER (ORDER BY month) AS change
FROM m
