WITH RECURSIVE {{_current}}, {{_fact}}
SELECT f.value_coding_system, f.value_code, count(*) AS n, count(DISTINCT f.res_id) AS responses
FROM fact f
WHERE f.answer_kind = 'coding' AND NOT EXISTS (
  SELECT 1 FROM concepts c WHERE c.system = f.value_coding_system AND c.code = f.value_code)
GROUP BY 1, 2
