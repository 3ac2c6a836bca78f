WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}}
SELECT s.questionnaire_url, s.month, t.theme, CAST(avg(s.numeric_value) AS DOUBLE) AS score, count(*) AS n
FROM scored s JOIN (SELECT DISTINCT questionnaire_url, link_id, theme FROM item_themes) t
  ON t.questionnaire_url = s.questionnaire_url AND t.link_id = s.item_linkid
GROUP BY 1, 2, 3
