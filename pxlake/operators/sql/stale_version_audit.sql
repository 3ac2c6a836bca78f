WITH mx AS (SELECT res_id, max(res_ver) AS max_ver FROM hfj_res_ver GROUP BY res_id),
audit AS (
  SELECT r.res_id, r.res_type, r.res_ver, mx.max_ver,
         CASE WHEN v.res_id IS NULL THEN 'missing'
              WHEN v.res_encoding <> 'JSON' THEN 'encoding'
              WHEN v.res_text_vc IS NULL THEN 'null_body'
              WHEN NOT json_valid(v.res_text_vc) THEN 'unparseable'
              WHEN mx.max_ver > r.res_ver THEN 'behind' END AS problem
  FROM hfj_resource r
  LEFT JOIN hfj_res_ver v ON v.res_id = r.res_id AND v.res_ver = r.res_ver
  LEFT JOIN mx ON mx.res_id = r.res_id
  WHERE r.res_deleted_at IS NULL
)
SELECT * FROM audit WHERE problem IS NOT NULL
