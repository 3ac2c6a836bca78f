WITH RECURSIVE {{_current}}, {{_fact}},
ids AS (
  SELECT r.res_id, r.res_type || '/' || coalesce(f.forced_id, CAST(r.res_id AS VARCHAR)) AS ref
  FROM hfj_resource r LEFT JOIN hfj_forced_id f ON f.resource_pid = r.res_id
  WHERE r.res_deleted_at IS NULL AND r.res_type IN ('Encounter', 'Patient')
),
header AS (
  SELECT p.ref AS patientid, e.ref AS encounterid
  FROM hfj_res_link l JOIN ids e ON e.res_id = l.src_resource_id AND e.ref LIKE 'Encounter/%'
  JOIN ids p ON p.res_id = l.target_resource_id AND p.ref LIKE 'Patient/%'
  LEFT JOIN hfj_spidx_date d ON d.res_id = l.src_resource_id AND d.sp_name = 'date'
  WHERE l.src_path IN ('Encounter.subject', 'Encounter.patient')
)
SELECT 'answer_fact' AS export, row_number() OVER (ORDER BY qr_id NULLS LAST, item_linkid NULLS LAST, answer_ordinal, res_id) AS rank,
       qr_id, item_linkid, answer_ordinal, res_id, NULL AS patientid, NULL AS encounterid
FROM fact
UNION ALL
SELECT 'encounter_header', row_number() OVER (ORDER BY patientid, encounterid), NULL, NULL, NULL, NULL, patientid, encounterid
FROM header
