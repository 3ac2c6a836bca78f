-- fragment: current resources with a parseable body
cur AS (
  SELECT r.res_id, r.res_type, r.res_ver, r.res_updated, r.res_published, r.res_deleted_at,
         r.fhir_id AS logical_id, v.res_text_vc AS body
  FROM hfj_resource r
  JOIN hfj_res_ver v ON v.res_id = r.res_id AND v.res_ver = r.res_ver
  WHERE r.res_deleted_at IS NULL AND v.res_encoding = 'JSON' AND v.res_text_vc IS NOT NULL
    AND json_valid(v.res_text_vc)
),
defs AS (
  SELECT *, json_extract_string(body, '$.url') AS url
  FROM cur WHERE res_type IN ('Questionnaire', 'CodeSystem', 'ValueSet')
),
newest AS (
  SELECT * FROM defs WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY res_type, url ORDER BY res_updated DESC, res_id DESC) = 1
)
