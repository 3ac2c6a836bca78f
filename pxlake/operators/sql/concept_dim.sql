WITH RECURSIVE {{_current}}, {{_fact}}
SELECT system, code, display, ordinal FROM concepts
