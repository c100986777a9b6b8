SELECT * EXCLUDE (ingest_ts) FROM (${bronze_ingest})
