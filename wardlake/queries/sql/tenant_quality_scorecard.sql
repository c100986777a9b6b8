WITH landed AS (
    SELECT trim(tenant_id, ' ') AS tenant_id, date_trunc('month', ingest_ts)::DATE AS load_month,
           count(DISTINCT source_path) AS file_count, count(*) AS landed_rows
    FROM admission_raw
    GROUP BY ALL
),
winners AS (SELECT *, date_trunc('month', ingest_ts)::DATE AS load_month FROM (${validate_rows})),
errors AS (
    SELECT tenant_id, load_month, top_error
    FROM winners, unnest(string_split(validation_error, '; ')) AS messages(top_error)
    WHERE validation_status = 'INVALID'
    GROUP BY tenant_id, load_month, top_error
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, load_month ORDER BY count(*) DESC, top_error) = 1
)
SELECT tenant_id, load_month, file_count, landed_rows,
       landed_rows - count(validation_status) AS removed_rows,
       count(*) FILTER (validation_status = 'INVALID') AS quarantined_rows,
       count(*) FILTER (validation_status = 'VALID') AS valid_rows,
       quarantined_rows / nullif(count(validation_status), 0) AS quarantine_rate, top_error
FROM landed
LEFT JOIN winners USING (tenant_id, load_month)
LEFT JOIN errors USING (tenant_id, load_month)
GROUP BY tenant_id, load_month, file_count, landed_rows, top_error
