SELECT res_id, item_pos, link_id, item_type FROM ({{questionnaire_items}}) qi
WHERE item_type IN ('choice','string','text','integer','boolean','decimal','date','dateTime','time')
