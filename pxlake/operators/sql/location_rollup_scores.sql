WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}}, {{_placed}},
-- UNION drops repeats, so a cycle ends
up AS (
  SELECT DISTINCT ward_ref AS start, ward_ref AS location_ref FROM wards WHERE ward_ref IS NOT NULL
  UNION
  SELECT up.start, p.part_of FROM up JOIN location_parts p USING (location_ref) WHERE p.part_of IS NOT NULL
)
SELECT up.location_ref, s.questionnaire_url, s.domain_code, any_value(p.level) AS level,
       CAST(avg(s.numeric_value) AS DOUBLE) AS score, count(*) AS n, count(DISTINCT s.res_id) AS responses
FROM scored s JOIN wards w USING (encounter_ref) JOIN up ON up.start = w.ward_ref
LEFT JOIN location_parts p ON p.location_ref = up.location_ref
GROUP BY 1, 2, 3
