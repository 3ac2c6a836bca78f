WITH RECURSIVE {{_current}}, {{_fact}}
SELECT res_id, qr_id, json_extract_string(body, '$.status') AS status, authored_ts,
       authored AS authored_text, questionnaire_ref, patient_ref, encounter_ref, clinician_ref,
       CASE WHEN json_type(body, '$.item') = 'ARRAY' THEN CAST(json_array_length(body, '$.item') AS INTEGER) END AS item_count
FROM qr_ctx
