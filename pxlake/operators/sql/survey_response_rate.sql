WITH {{_current}},
stays AS (
  SELECT 'Encounter/' || logical_id AS encounter_ref, json_extract_string(body, '$.location[0].location.reference') AS ward_ref,
         try_cast(json_extract_string(body, '$.period.end') AS TIMESTAMPTZ) AS ended_at
  FROM cur WHERE res_type = 'Encounter'
),
first AS (
  SELECT json_extract_string(body, '$.encounter.reference') AS encounter_ref, min(try_cast(json_extract_string(body, '$.authored') AS TIMESTAMPTZ)) AS answered_at
  FROM cur WHERE res_type = 'QuestionnaireResponse' GROUP BY 1
)
SELECT strftime(s.ended_at AT TIME ZONE 'Europe/Zurich', '%Y-%m') AS month, s.ward_ref, count(*) AS stays, count(f.encounter_ref) AS responded,
       100.0 * count(f.encounter_ref) / count(*) AS rate, avg((epoch_us(f.answered_at) - epoch_us(s.ended_at)) / 86400000000.0) AS mean_delay_days
FROM stays s LEFT JOIN first f USING (encounter_ref) WHERE s.ended_at IS NOT NULL GROUP BY 1, 2
