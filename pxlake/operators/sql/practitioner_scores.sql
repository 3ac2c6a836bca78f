WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}}
SELECT clinician_ref, questionnaire_url, domain_code, CAST(avg(numeric_value) AS DOUBLE) AS score,
       count(*) AS n, count(DISTINCT res_id) AS responses
FROM scored WHERE clinician_ref IS NOT NULL GROUP BY 1, 2, 3
