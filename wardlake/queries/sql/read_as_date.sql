-- The date that the column `text` spells in a known format.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
     WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
END::DATE
