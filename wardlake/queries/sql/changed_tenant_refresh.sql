WITH admission_raw AS (${bronze_ingest}),
changed AS (
    SELECT trim(tenant_id, ' ')
    FROM (${classified_lines}) JOIN (${feeds}) USING (folder)
    WHERE is_admission_file AND landed_ts >= TIMESTAMP '2024-12-31 12:00:00'
)
SELECT tenant_id, tenant_id IN (FROM changed) AS rebuilt,
       count(*) FILTER (table_name = 'bronze.csv_admission_raw') AS bronze_rows,
       count(*) FILTER (table_name = 'silver.csv_admission_valid') AS valid_rows,
       count(*) FILTER (table_name = 'silver.csv_admission_quarantine') AS quarantined_rows,
       count(*) FILTER (table_name = 'gold.csv_admission_metrics') AS metric_rows
FROM (${layer_rows})
GROUP BY tenant_id
