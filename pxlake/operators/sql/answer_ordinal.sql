WITH RECURSIVE {{_current}}, {{_fact}}
SELECT res_id, item_linkid AS link_id, node_pos, CAST(answer_pos AS INTEGER) AS answer_pos,
       row_number() OVER (PARTITION BY res_id, item_linkid ORDER BY node_pos, answer_pos) AS answer_ordinal
FROM ans
