SELECT r.res_id, r.res_type, r.res_ver, r.res_updated, r.res_published, r.res_deleted_at,
       r.fhir_id AS logical_id, v.res_encoding, v.res_text_vc AS res_jsonb
FROM hfj_resource r
JOIN hfj_res_ver v ON v.res_id = r.res_id AND v.res_ver = r.res_ver
WHERE r.res_deleted_at IS NULL AND v.res_encoding = 'JSON' AND v.res_text_vc IS NOT NULL
