SELECT admission_id, tenant_id, column_name,
       length(mrn) >= 4 AND contains(lower(text), lower(mrn)) AS has_mrn,
       coalesce(length(patient_last_name) >= 4 AND contains(lower(text), lower(patient_last_name)),
                false) AS has_last_name
FROM (${gold_publish})
UNPIVOT (text FOR column_name IN (
    admit_type, department, attending_provider_id, discharge_disposition))
WHERE has_mrn OR has_last_name
