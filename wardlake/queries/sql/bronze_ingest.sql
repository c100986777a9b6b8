SELECT tenant_id, tenant_name,
       fields[1] AS source_file_tenant_id, fields[2] AS mrn, fields[3] AS patient_first_name,
       fields[4] AS patient_last_name, fields[5] AS date_of_birth, fields[6] AS gender,
       fields[7] AS admit_datetime, fields[8] AS discharge_datetime, fields[9] AS admit_type,
       fields[10] AS department, fields[11] AS attending_provider_id,
       fields[12] AS admit_diagnosis_code, fields[13] AS discharge_diagnosis_code,
       fields[14] AS discharge_disposition, fields[15] AS length_of_stay_days,
       file_path AS source_path, TIMESTAMP '2025-01-01' AS ingest_ts
FROM (${split_lines}) JOIN (${feeds}) USING (folder)
