SELECT r.res_id, r.res_type, coalesce(f.forced_id, CAST(r.res_id AS VARCHAR)) AS public_id
FROM hfj_resource r LEFT JOIN hfj_forced_id f ON f.resource_pid = r.res_id
WHERE r.res_deleted_at IS NULL AND r.res_type IN ('Encounter', 'Patient', 'Practitioner')
