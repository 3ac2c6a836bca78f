WITH RECURSIVE {{_current}}, {{_fact}}, {{_scored}}, {{_placed}},
patients AS (
  SELECT 'Patient/' || logical_id AS patient_ref, json_extract_string(body, '$.gender') AS gender,
         try_cast(left(json_extract_string(body, '$.birthDate'), 10) ||
                  CASE length(json_extract_string(body, '$.birthDate')) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END AS DATE) AS born
  FROM cur WHERE res_type = 'Patient'
),
answers AS (
  SELECT w.ward_ref, s.questionnaire_url, s.numeric_value, p.gender, p.born, CAST(s.authored_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM scored s JOIN wards w USING (encounter_ref) LEFT JOIN patients p USING (patient_ref)
  WHERE w.ward_ref IS NOT NULL
),
strata AS (
  SELECT *, floor((year(day) - year(born) - CASE WHEN strftime(day, '%m%d') < strftime(born, '%m%d') THEN 1 ELSE 0 END) / 10) AS decade
  FROM answers
),
expected AS (
  SELECT *, avg(numeric_value) OVER (PARTITION BY questionnaire_url, gender, decade) AS expected,
         avg(numeric_value) OVER (PARTITION BY questionnaire_url) AS overall
  FROM strata
)
SELECT ward_ref, questionnaire_url, count(*) AS n, avg(numeric_value) AS score, avg(expected) AS expected,
       avg(numeric_value) - avg(expected) + any_value(overall) AS adjusted
FROM expected GROUP BY 1, 2
