SELECT tenant_id, source_path, count(*) AS row_count FROM admission_raw GROUP BY ALL
