WITH {{_current}}
SELECT json_extract_string(v.body, '$.url') AS valueset_url, json_extract_string(i.inc, '$.system') AS system_url
FROM cur v, LATERAL (SELECT unnest(json_extract(v.body, '$.compose.include[*]')) AS inc) i
WHERE v.res_type = 'ValueSet'
