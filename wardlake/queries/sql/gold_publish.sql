SELECT sha256(tenant_id || '||' || mrn || '||' || admit_datetime::VARCHAR) AS admission_id,
       * EXCLUDE (source_file_tenant_id, source_path, ingest_ts)
FROM admission_valid
