SELECT tenant_id, mrn, admit_datetime, validation_error AS error FROM (${broken_rules})
