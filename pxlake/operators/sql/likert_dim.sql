WITH {{_current}},
rows_ AS (
  SELECT n.url, json_extract_string(c.concept, '$.code') AS likert_code,
         json_extract_string(c.concept, '$.display') AS likert_label,
         CAST(round(try_cast(json_extract_string(p.p, '$.valueDecimal') AS DECIMAL(38,10))) AS INTEGER) AS ordinal_value
  FROM newest n, LATERAL (SELECT unnest(json_extract(n.body, '$.concept[*]')) AS concept) c
  LEFT JOIN LATERAL (SELECT p FROM (SELECT unnest(json_extract(c.concept, '$.property[*]')) AS p)
                     WHERE json_extract_string(p, '$.code') = 'ordinalValue') p ON TRUE
  WHERE n.res_type = 'CodeSystem' AND n.url = 'http://example.org/fhir/CodeSystem/nreq-likert-3'
)
SELECT url, likert_code, likert_label, ordinal_value,
       CAST(row_number() OVER (ORDER BY ordinal_value DESC NULLS FIRST, likert_code ASC NULLS LAST) AS INTEGER) AS rank
FROM rows_
