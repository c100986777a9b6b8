SELECT file_path, line_no,
       CASE WHEN len(fields) < 15 THEN 'short' WHEN len(fields) > 15 THEN 'long' ELSE 'header' END
           AS problem,
       len(fields)::INTEGER AS field_count, line_text
FROM (${split_lines}) SEMI JOIN (${feeds}) USING (folder)
WHERE len(fields) <> 15 OR lower(trim(fields[2], ' ')) = 'mrn'
