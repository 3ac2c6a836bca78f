WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}}
SELECT questionnaire_url, month, domain_code, CAST(avg(numeric_value) AS DOUBLE) AS score, count(*) AS n
FROM scored GROUP BY 1, 2, 3
