SELECT kind, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE exit_code = 28) AS timeouts, avg(time_total) AS mean_seconds,
       max(time_total) AS max_seconds, sum(size_upload) AS bytes_up
FROM upload_log GROUP BY 1, 2
