WITH RECURSIVE {{_current}}, {{_fact}},
paths(res_id, depth, path, lpath, item) AS (
  SELECT res_id, 1, [p], coalesce(json_extract_string(item, '$.linkId'), ''), item FROM top_items
  UNION ALL
  SELECT n.res_id, n.depth + 1, list_append(n.path, c.p),
         n.lpath || '/' || coalesce(json_extract_string(c.item, '$.linkId'), ''), c.item
  FROM paths n, LATERAL (SELECT unnest(json_extract(n.item, '$.item[*]')) AS item,
                                generate_subscripts(json_extract(n.item, '$.item[*]'), 1) AS p) c
)
SELECT res_id, row_number() OVER (PARTITION BY res_id ORDER BY depth, path) AS node_pos,
       CAST(depth AS INTEGER) AS depth, json_extract_string(item, '$.linkId') AS link_id, lpath AS path,
       CAST(coalesce(CASE WHEN json_type(item, '$.answer') = 'ARRAY' THEN json_array_length(item, '$.answer') END, 0) AS INTEGER) AS answer_count
FROM paths
