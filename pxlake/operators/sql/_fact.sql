-- fragment: the scored answer fact (needs _current)
concepts AS (
  SELECT n.url AS system, json_extract_string(c.concept, '$.code') AS code,
         json_extract_string(c.concept, '$.display') AS display,
         coalesce(
           (SELECT try_cast(json_extract_string(p, '$.valueDecimal') AS DECIMAL(38,10))
              FROM (SELECT unnest(json_extract(c.concept, '$.property[*]')) AS p) WHERE json_extract_string(p, '$.code') = 'ordinalValue' LIMIT 1),
           (SELECT try_cast(json_extract_string(e, '$.valueDecimal') AS DECIMAL(38,10))
              FROM (SELECT unnest(json_extract(c.concept, '$.extension[*]')) AS e) WHERE json_extract_string(e, '$.url') = 'http://hl7.org/fhir/StructureDefinition/ordinalValue' LIMIT 1)
         ) AS ordinal
  FROM newest n, LATERAL (SELECT unnest(json_extract(n.body, '$.concept[*]')) AS concept) c
  WHERE n.res_type = 'CodeSystem'
),
qr AS (
  SELECT res_id, logical_id AS qr_id, res_updated, body,
         json_extract_string(body, '$.authored') AS authored,
         json_extract_string(body, '$.questionnaire') AS questionnaire_ref,
         json_extract_string(body, '$.subject.reference') AS patient_ref,
         json_extract_string(body, '$.encounter.reference') AS encounter_ref,
         json_extract_string(body, '$.author.reference') AS clinician_ref
  FROM cur WHERE res_type = 'QuestionnaireResponse'
),
qr_ctx AS (
  SELECT *, CASE WHEN regexp_full_match(authored, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:?\d{2})?')
                 THEN try_cast(authored AS TIMESTAMPTZ) END AS authored_ts
  FROM qr
),
top_items AS (
  SELECT q.res_id, t.item, t.p
  FROM qr q, LATERAL (SELECT unnest(json_extract(q.body, '$.item[*]')) AS item,
                             generate_subscripts(json_extract(q.body, '$.item[*]'), 1) AS p) t
),
nodes(res_id, depth, path, item) AS (
  SELECT res_id, 1, [p], item FROM top_items
  UNION ALL
  SELECT n.res_id, n.depth + 1, list_append(n.path, c.p), c.item
  FROM nodes n, LATERAL (SELECT unnest(json_extract(n.item, '$.item[*]')) AS item,
                                generate_subscripts(json_extract(n.item, '$.item[*]'), 1) AS p) c
),
numbered AS (
  SELECT res_id, depth, item, json_extract_string(item, '$.linkId') AS link_id,
         row_number() OVER (PARTITION BY res_id ORDER BY depth, path) AS node_pos
  FROM nodes
),
ans AS (
  SELECT n.res_id, n.node_pos, n.link_id AS item_linkid, a.ans, a.ap AS answer_pos
  FROM numbered n, LATERAL (SELECT unnest(json_extract(n.item, '$.answer[*]')) AS ans,
                                   generate_subscripts(json_extract(n.item, '$.answer[*]'), 1) AS ap) a
),
typed AS (
  SELECT a.*,
    CASE WHEN json_type(ans -> 'valueString') = 'VARCHAR' THEN ans ->> 'valueString' END AS value_string,
    CASE WHEN json_type(ans -> 'valueInteger') IN ('BIGINT', 'UBIGINT') THEN try_cast(ans ->> 'valueInteger' AS INTEGER) END AS value_integer,
    CASE WHEN json_type(ans -> 'valueDecimal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(ans ->> 'valueDecimal' AS DECIMAL(38,10)) END AS value_decimal,
    CASE WHEN json_type(ans -> 'valueBoolean') = 'BOOLEAN' THEN (ans ->> 'valueBoolean')::BOOLEAN END AS value_boolean,
    CASE WHEN json_type(ans -> 'valueDateTime') = 'VARCHAR' THEN ans ->> 'valueDateTime' END AS value_datetime,
    CASE WHEN json_type(ans -> 'valueDate') = 'VARCHAR' THEN ans ->> 'valueDate' END AS value_date,
    json_extract_string(ans, '$.valueCoding.system') AS value_coding_system,
    json_extract_string(ans, '$.valueCoding.code') AS value_code,
    json_extract_string(ans, '$.valueCoding.display') AS own_display,
    CASE WHEN (ans -> 'valueCoding') IS NOT NULL THEN 'coding'
         WHEN (ans -> 'valueString') IS NOT NULL THEN 'string'
         WHEN (ans -> 'valueInteger') IS NOT NULL THEN 'integer'
         WHEN (ans -> 'valueDecimal') IS NOT NULL THEN 'decimal'
         WHEN (ans -> 'valueBoolean') IS NOT NULL THEN 'boolean'
         WHEN (ans -> 'valueDate') IS NOT NULL THEN 'date'
         WHEN (ans -> 'valueTime') IS NOT NULL THEN 'time'
         ELSE 'other' END AS answer_kind
  FROM ans a
),
fact AS (
  SELECT t.res_id, q.qr_id, q.res_updated, q.authored_ts, q.questionnaire_ref, q.patient_ref,
         q.encounter_ref, q.clinician_ref, t.item_linkid,
         row_number() OVER (PARTITION BY t.res_id, t.item_linkid ORDER BY t.node_pos, t.answer_pos) AS answer_ordinal,
         t.value_string, t.value_integer, t.value_decimal, t.value_boolean, t.value_datetime,
         t.value_date, t.value_coding_system, t.value_code,
         coalesce(t.own_display, c.display) AS value_display, t.answer_kind,
         CAST(CASE WHEN c.ordinal IS NOT NULL THEN c.ordinal
              WHEN (t.ans -> 'valueInteger') IS NOT NULL THEN t.value_integer
              WHEN (t.ans -> 'valueDecimal') IS NOT NULL THEN t.value_decimal
              WHEN (t.ans -> 'valueBoolean') IS NOT NULL THEN CASE WHEN t.value_boolean THEN 1 ELSE 0 END
         END AS DECIMAL(38,10)) AS numeric_value
  FROM typed t
  JOIN qr_ctx q ON q.res_id = t.res_id
  LEFT JOIN concepts c ON c.system = t.value_coding_system AND c.code = t.value_code
)
