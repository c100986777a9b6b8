-- The time that the column `text` spells in a known format.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?')
     THEN try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
     WHEN regexp_full_match(text, '\d\d-\d\d-\d{4} \d\d:\d\d(:\d\d)?')
     THEN try_strptime(text, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M'])
END
