WITH {{_current}}
SELECT res_type, url, count(*) AS copies, list_sort(list(res_id)) AS res_ids,
       arg_max(res_id, (res_updated, res_id)) AS kept_res_id
FROM defs WHERE url IS NOT NULL GROUP BY res_type, url HAVING count(*) > 1
