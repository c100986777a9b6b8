SELECT tenant_id, tenant_name, source_file_tenant_id, mrn FROM (${bronze_ingest})
