WITH RECURSIVE {{_current}}, {{_fact}}
SELECT questionnaire_ref, item_linkid, answer_kind, count(*) AS n,
       count(DISTINCT res_id) AS responses, count(numeric_value) AS scored
FROM fact GROUP BY 1, 2, 3
