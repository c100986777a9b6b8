SELECT file_path,
       CASE WHEN NOT EXISTS (FROM tenant_config WHERE source_path IN (folder, folder || '/'))
            THEN 'no_feed'
            WHEN NOT EXISTS (FROM (${feeds}) AS feeds WHERE feeds.folder = files.folder)
            THEN 'feed_not_selected'
            WHEN NOT is_admission_file THEN 'name_skipped'
            ELSE 'read'
       END AS status,
       line_count, record_count, landed_ts
FROM (
    SELECT file_path, folder, is_admission_file, count(*) AS line_count,
           count(*) FILTER (is_record) AS record_count, max(landed_ts) AS landed_ts
    FROM (${classified_lines})
    GROUP BY ALL
) AS files
