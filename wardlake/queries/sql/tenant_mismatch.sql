SELECT tenant_id, source_file_tenant_id, source_path
FROM admission_raw
WHERE upper(tenant_id) <> upper(source_file_tenant_id)
