SELECT tenant_id, mrn, admit_datetime,
       len(string_split(validation_error, '; '))::INTEGER AS error_count, validation_error
FROM (${silver_quarantine})
