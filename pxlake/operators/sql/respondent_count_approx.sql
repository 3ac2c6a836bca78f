WITH RECURSIVE {{_current}}, {{_fact}}
SELECT regexp_replace(questionnaire_ref, '\|.*$', '') AS questionnaire_url,
       strftime(authored_ts AT TIME ZONE 'Europe/Zurich', '%Y-%m') AS month,
       count(DISTINCT patient_ref) AS respondents, count(*) AS responses
FROM qr_ctx WHERE authored_ts IS NOT NULL AND patient_ref IS NOT NULL
GROUP BY 1, 2
