WITH {{_current}}
SELECT res_id, logical_id, res_updated, res_published, res_ver,
       json_extract_string(body, '$.url') AS url, json_extract_string(body, '$.version') AS version,
       json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.title') AS title,
       json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.date') AS authored_date,
       json_extract_string(body, '$.publisher') AS publisher,
       CASE WHEN json_type(body, '$.item') = 'ARRAY' THEN CAST(json_array_length(body, '$.item') AS INTEGER) END AS item_count,
       body AS resource
FROM cur WHERE res_type = 'Questionnaire'
