SELECT * EXCLUDE (tenant_id, tenant_name, source_path, ingest_ts) FROM (${bronze_ingest})
