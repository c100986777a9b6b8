SELECT tenant_id, display_name AS tenant_name, regexp_replace(source_path, '/$', '') AS folder
FROM tenant_config
WHERE active_flag AND source_type = 'csv_admission'
