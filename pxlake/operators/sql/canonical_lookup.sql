WITH {{_current}}
SELECT res_id, res_type, url, res_updated FROM defs
WHERE res_type = 'Questionnaire' AND url = 'http://example.org/fhir/Questionnaire/NREQ'
ORDER BY res_updated DESC, res_id DESC LIMIT 1
