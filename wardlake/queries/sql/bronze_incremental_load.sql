WITH arrivals AS (
    SELECT file_path AS source_path, max(landed_ts) AS arrived FROM landing_lines GROUP BY ALL
)
SELECT tenant_id, source_path,
       CASE WHEN arrived < TIMESTAMP '2024-05-01' THEN TIMESTAMP '2024-05-01'
            WHEN arrived < TIMESTAMP '2024-09-01' THEN TIMESTAMP '2024-09-01'
            ELSE TIMESTAMP '2025-01-01'
       END AS ingest_ts,
       count(*) AS row_count
FROM (${bronze_ingest}) JOIN arrivals USING (source_path)
WHERE arrived < TIMESTAMP '2025-01-01'
GROUP BY ALL
