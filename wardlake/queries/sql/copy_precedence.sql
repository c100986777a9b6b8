-- The order in which the cleansed copies of a stay win deduplication. Nulls sort last.
ingest_ts DESC, source_path DESC, tenant_name, source_file_tenant_id, patient_first_name,
patient_last_name, date_of_birth, date_of_birth_raw, gender, discharge_datetime, admit_type,
department, attending_provider_id, admit_diagnosis_code, discharge_diagnosis_code,
discharge_disposition, length_of_stay_days
