-- fragment: the ward of each encounter (needs _current)
wards AS (
  SELECT 'Encounter/' || logical_id AS encounter_ref,
         json_extract_string(body, '$.location[0].location.reference') AS ward_ref
  FROM cur WHERE res_type = 'Encounter'
)
