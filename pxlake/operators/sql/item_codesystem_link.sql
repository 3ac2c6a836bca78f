SELECT qi.questionnaire_url, qi.link_id, qi.answer_valueset, vs.system_url AS codesystem_fk
FROM ({{questionnaire_items}}) qi LEFT JOIN ({{valueset_systems}}) vs ON vs.valueset_url = qi.answer_valueset
