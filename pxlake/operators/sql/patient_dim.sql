WITH {{_current}}
SELECT res_id, logical_id AS patient_id, res_updated, json_extract_string(body, '$.gender') AS gender,
       json_extract_string(body, '$.birthDate') AS birth_date, body AS resource
FROM cur WHERE res_type = 'Patient'
