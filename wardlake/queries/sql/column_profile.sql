SELECT trim(tenant_id, ' ') AS tenant_id, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% '))
           AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM admission_raw
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    source_file_tenant_id, mrn, patient_first_name, patient_last_name, date_of_birth, gender,
    admit_datetime, discharge_datetime, admit_type, department, attending_provider_id,
    admit_diagnosis_code, discharge_diagnosis_code, discharge_disposition, length_of_stay_days))
GROUP BY ALL
