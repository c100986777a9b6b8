WITH admission_raw AS (${bronze_ingest})
FROM (${raw_to_metrics})
