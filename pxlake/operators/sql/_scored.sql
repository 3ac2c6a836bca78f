-- fragment: scored answers with survey, domain and month (needs _current, _fact)
q_items AS (
  SELECT n.url AS questionnaire_url, json_extract_string(i.item, '$.linkId') AS link_id,
         json_extract_string(i.item, '$.type') AS item_type,
         (SELECT max(json_extract_string(c, '$.code')) FROM (SELECT unnest(json_extract(i.item, '$.code[*]')) AS c)
           WHERE json_extract_string(c, '$.system') = 'http://example.org/fhir/CodeSystem/prem-paris-domain') AS domain_code
  FROM newest n, LATERAL (SELECT unnest(json_extract(n.body, '$.item[*]')) AS item) i
  WHERE n.res_type = 'Questionnaire'
),
domains AS (
  SELECT questionnaire_url, link_id, max(domain_code) AS domain_code FROM q_items
  WHERE item_type IN ('choice','string','text','integer','boolean','decimal','date','dateTime','time')
  GROUP BY 1, 2
),
scored AS (
  SELECT f.*, d.questionnaire_url, d.domain_code,
         strftime(f.authored_ts AT TIME ZONE 'Europe/Zurich', '%Y-%m') AS month
  FROM fact f JOIN domains d
    ON d.questionnaire_url = regexp_replace(f.questionnaire_ref, '\|.*$', '') AND d.link_id = f.item_linkid
  WHERE f.numeric_value IS NOT NULL AND f.authored_ts IS NOT NULL
)
