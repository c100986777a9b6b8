WITH files AS (
    SELECT file_path, max(landed_ts) AS arrived,
           list(line_text ORDER BY line_text) FILTER (is_record) AS content
    FROM (${classified_lines})
    GROUP BY ALL
)
SELECT file_path,
       first_value(file_path) OVER (PARTITION BY content ORDER BY arrived, file_path)
           AS original_path,
       count(*) OVER (PARTITION BY content) AS file_count, len(content) AS record_count
FROM files
WHERE len(content) > 0
QUALIFY file_count > 1
