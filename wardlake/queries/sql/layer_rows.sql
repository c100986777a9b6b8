-- The table and tenant of every row that the raw rows give in any of the five tables.
WITH admission_valid AS (${silver_curate})
SELECT 'bronze.csv_admission_raw' AS table_name, trim(tenant_id, ' ') AS tenant_id
FROM admission_raw
UNION ALL SELECT 'silver.csv_admission_valid', tenant_id FROM admission_valid
UNION ALL SELECT 'silver.csv_admission_quarantine', tenant_id FROM (${silver_quarantine})
UNION ALL SELECT 'gold.csv_admissions', tenant_id FROM (${gold_publish})
UNION ALL SELECT 'gold.csv_admission_metrics', tenant_id FROM (${gold_metrics})
