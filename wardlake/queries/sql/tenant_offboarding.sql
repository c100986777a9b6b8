WITH admission_raw AS (${bronze_ingest})
SELECT table_name, tenant_id, count(*) AS rows_before,
       count(*) FILTER (tenant_id <> 'hosp07') AS rows_after
FROM (${layer_rows})
GROUP BY ALL
