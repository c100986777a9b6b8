SELECT tenant_id, mrn, admit_datetime, admission_id FROM (${gold_publish})
