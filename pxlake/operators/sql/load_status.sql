SELECT log_id, kind,
  CASE WHEN kind IN ('bundle_upload', 'definition_upload') THEN
         CASE WHEN exit_code = 0 AND http_code BETWEEN 200 AND 299 THEN 'success'
              WHEN exit_code = 28 THEN 'timeout' ELSE 'error' END
       WHEN kind = 'import_submit' THEN CASE WHEN http_code = 202 THEN 'running' ELSE 'error' END
       WHEN kind = 'import_poll' THEN
         CASE WHEN http_code = 202 THEN 'running'
              WHEN http_code = 200 THEN
                CASE WHEN coalesce(regexp_matches(body, '"status"\s*:\s*"FAILED"', 'i'), false)
                       OR coalesce(contains(lower(body), 'job is in failed state'), false)
                     THEN 'failed' ELSE 'done' END
              ELSE 'error' END
       ELSE 'error' END AS status,
  coalesce(nullif(regexp_extract(headers, '(?m)^(?i:content-location):[^\r\n]*?_jobId=([0-9A-Fa-f-]+)', 1), ''),
           nullif(regexp_extract(body, 'ID: ([0-9A-Fa-f-]+)', 1), ''),
           nullif(regexp_extract(body, '"jobId"\s*:\s*"([^"]*)"', 1), '')) AS job_id
FROM upload_log
