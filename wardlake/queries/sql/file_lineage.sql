SELECT tenant_id, mrn, admit_datetime, source_path, ingest_ts FROM (${bronze_ingest})
