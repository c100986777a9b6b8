SELECT reader, tenant_id, department, count(*) AS admission_count,
       count(DISTINCT mrn) AS distinct_mrns,
       count(*) FILTER (date_of_birth < DATE '1950-01-01') AS born_before_1950,
       count(*) FILTER (patient_last_name IS NULL OR patient_last_name = '') AS missing_last_names
FROM (${gold_masking})
GROUP BY ALL
