SELECT tenant_id, tenant_name, discharge_disposition, count(*) AS discharge_count
FROM admission_valid
GROUP BY ALL
