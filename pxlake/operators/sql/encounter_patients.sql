SELECT l.src_resource_id AS encounter_res_id, l.target_resource_id AS patient_res_id, l.src_path
FROM hfj_res_link l
JOIN hfj_resource e ON e.res_id = l.src_resource_id AND e.res_type = 'Encounter' AND e.res_deleted_at IS NULL
JOIN hfj_resource p ON p.res_id = l.target_resource_id AND p.res_type = 'Patient' AND p.res_deleted_at IS NULL
WHERE l.src_path IN ('Encounter.subject', 'Encounter.patient')
