SELECT tenant_id, mrn,
       arg_max(patient_first_name, admit_datetime) FILTER (patient_first_name <> '')
           AS patient_first_name,
       arg_max(patient_last_name, admit_datetime) FILTER (patient_last_name <> '')
           AS patient_last_name,
       arg_max(date_of_birth, admit_datetime) FILTER (date_of_birth IS NOT NULL) AS date_of_birth,
       arg_max(gender, admit_datetime) FILTER (gender <> '') AS gender,
       min(admit_datetime) AS first_admit, max(admit_datetime) AS last_admit,
       count(*) AS admission_count
FROM admission_valid
GROUP BY tenant_id, mrn
