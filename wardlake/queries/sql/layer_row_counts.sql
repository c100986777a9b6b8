SELECT table_name, count(tenant_id) AS row_count
FROM (VALUES ('bronze.csv_admission_raw'), ('silver.csv_admission_valid'),
             ('silver.csv_admission_quarantine'), ('gold.csv_admissions'),
             ('gold.csv_admission_metrics')) AS layers(table_name)
LEFT JOIN (${layer_rows}) USING (table_name)
GROUP BY ALL
