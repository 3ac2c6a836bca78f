WITH {{_current}}
SELECT q.res_id, json_extract_string(q.body, '$.url') AS questionnaire_url,
       json_extract_string(q.body, '$.version') AS questionnaire_version,
       json_extract_string(q.body, '$.identifier[0].value') AS questionnaire_identifier,
       CAST(i.p AS INTEGER) AS item_pos, json_extract_string(i.item, '$.linkId') AS link_id,
       json_extract_string(i.item, '$.text') AS questionnaire_text,
       json_extract_string(i.item, '$.type') AS item_type,
       try_cast(json_extract_string(i.item, '$.required') AS BOOLEAN) AS required,
       json_extract_string(i.item, '$.answerValueSet') AS answer_valueset
FROM cur q, LATERAL (SELECT unnest(json_extract(q.body, '$.item[*]')) AS item,
                            generate_subscripts(json_extract(q.body, '$.item[*]'), 1) AS p) i
WHERE q.res_type = 'Questionnaire'
