-- One row for each rule that a quarantined stay breaks.
SELECT tenant_id, mrn, admit_datetime, source_path,
       unnest(string_split(validation_error, '; ')) AS validation_error
FROM (${silver_quarantine})
