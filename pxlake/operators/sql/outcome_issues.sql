SELECT l.log_id, CAST(i.p AS INTEGER) AS issue_pos,
       coalesce(json_extract_string(i.issue, '$.severity'), '?') AS severity,
       coalesce(json_extract_string(i.issue, '$.code'), '?') AS code,
       coalesce(json_extract_string(i.issue, '$.diagnostics'), json_extract_string(i.issue, '$.details.text'), '') AS message
FROM upload_log l, LATERAL (SELECT unnest(json_extract(l.body, '$.issue[*]')) AS issue,
                                   generate_subscripts(json_extract(l.body, '$.issue[*]'), 1) AS p) i
WHERE json_valid(l.body) AND json_type(l.body) = 'OBJECT'
  AND json_extract_string(l.body, '$.resourceType') = 'OperationOutcome'
