WITH fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${keyed_copies}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        patient_first_name, patient_last_name, date_of_birth, gender, discharge_datetime,
        admit_type, department, attending_provider_id, admit_diagnosis_code,
        discharge_diagnosis_code, discharge_disposition, length_of_stay_days))
),
stays AS (
    SELECT tenant_id, column_name, count(DISTINCT value) AS variants,
           bool_or(value IS NULL) AS has_null
    FROM fields
    GROUP BY tenant_id, mrn, admit_datetime, column_name
    HAVING count(*) > 1
)
SELECT tenant_id, column_name, count(*) AS repeated_stays,
       count(*) FILTER (variants > 1) AS conflicting_stays,
       count(*) FILTER (variants > 0 AND has_null) AS partly_null_stays
FROM stays
GROUP BY ALL
