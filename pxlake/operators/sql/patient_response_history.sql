WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}},
per_response AS (
  SELECT patient_ref, questionnaire_url, domain_code, res_id, max(authored_ts) AS authored_ts,
         CAST(avg(numeric_value) AS DOUBLE) AS score, count(*) AS n
  FROM scored WHERE patient_ref IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT patient_ref, questionnaire_url, domain_code, res_id, authored_ts, score, n,
       lag(score) OVER w AS previous_score, score - lag(score) OVER w AS change
FROM per_response
WINDOW w AS (PARTITION BY patient_ref, questionnaire_url, domain_code ORDER BY authored_ts, res_id)
