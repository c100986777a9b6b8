SELECT feeds.*, coalesce(file_count, 0) AS file_count, coalesce(record_count, 0) AS record_count
FROM (${feeds}) AS feeds
LEFT JOIN (
    SELECT folder, count(DISTINCT file_path) AS file_count,
           count(*) FILTER (is_record) AS record_count
    FROM (${classified_lines})
    WHERE is_admission_file
    GROUP BY ALL
) USING (folder)
