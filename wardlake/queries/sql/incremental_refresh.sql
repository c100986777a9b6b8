-- Each row is stamped with the clock of its load, and judged at that clock.
WITH arrivals AS (
    SELECT file_path AS source_path, max(landed_ts) AS arrived FROM landing_lines GROUP BY ALL
),
admission_raw AS (
    SELECT landed.* REPLACE (
        if(arrived < '2024-09-01', TIMESTAMP '2024-09-01', ingest_ts) AS ingest_ts)
    FROM (${bronze_ingest}) AS landed JOIN arrivals USING (source_path)
    WHERE arrived < '2025-01-01'
),
admission_valid AS (FROM (${silver_curate}) WHERE admit_datetime <= ingest_ts)
FROM (${gold_metrics})
