SELECT tenant_id, mrn, gender, admit_datetime, validation_status, validation_error
FROM (${validate_rows})
