-- The records of admission files with their unquoted fields.
SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"?|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN field LIKE '"%'
                    THEN regexp_replace(
                        regexp_extract(field, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                    ELSE field
               END, '')
       ) AS fields
FROM (${classified_lines})
WHERE is_admission_file AND is_record
