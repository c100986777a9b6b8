SELECT *,
       regexp_extract(file_path, '^(.*)/', 1) AS folder,
       regexp_matches(file_path, '(^|/)[^_./][^/]*\.txt$') AS is_admission_file,
       regexp_matches(line_text, '\S') AS is_record
FROM landing_lines
