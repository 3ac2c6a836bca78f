SELECT res_type, count(res_id) AS n FROM hfj_resource GROUP BY res_type
