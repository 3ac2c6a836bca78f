SELECT src_resource_id AS encounter_res_id, min(target_resource_id) AS practitioner_res_id
FROM hfj_res_link WHERE src_path = 'Encounter.participant.individual'
GROUP BY src_resource_id
