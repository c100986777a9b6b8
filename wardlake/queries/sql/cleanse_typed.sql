SELECT trim(tenant_id, ' ') AS tenant_id,
       trim(tenant_name, ' ') AS tenant_name,
       trim(source_file_tenant_id, ' ') AS source_file_tenant_id,
       trim(mrn, ' ') AS mrn,
       trim(patient_first_name, ' ') AS patient_first_name,
       trim(patient_last_name, ' ') AS patient_last_name,
       [${read_as_date} FOR text IN [raw.date_of_birth]][1] AS date_of_birth,
       trim(raw.date_of_birth, ' ') AS date_of_birth_raw,
       upper(trim(gender, ' ')) AS gender,
       [${read_as_time} FOR text IN [admit_datetime]][1] AS admit_datetime,
       [${read_as_time} FOR text IN [discharge_datetime]][1] AS discharge_datetime,
       trim(admit_type, ' ') AS admit_type,
       trim(department, ' ') AS department,
       trim(attending_provider_id, ' ') AS attending_provider_id,
       trim(admit_diagnosis_code, ' ') AS admit_diagnosis_code,
       trim(discharge_diagnosis_code, ' ') AS discharge_diagnosis_code,
       trim(discharge_disposition, ' ') AS discharge_disposition,
       try_cast(regexp_extract(length_of_stay_days, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
           AS length_of_stay_days,
       source_path,
       ingest_ts
FROM admission_raw AS raw
