SELECT tenant_id, mrn, admit_datetime, discharge_datetime, date_of_birth, length_of_stay_days
FROM admission_raw
