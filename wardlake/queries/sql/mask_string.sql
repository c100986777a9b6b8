SELECT reader, admission_id, mrn, patient_first_name, patient_last_name FROM (${gold_masking})
