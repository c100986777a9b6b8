SELECT tenant_id, mrn, admit_datetime
FROM (SELECT *, admit_datetime AS text FROM admission_raw)
WHERE trim(text, ' ') <> '' AND ${read_as_time} IS NULL
