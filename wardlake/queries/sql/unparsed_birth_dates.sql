SELECT tenant_id, mrn, date_of_birth
FROM (SELECT *, date_of_birth AS text FROM admission_raw)
WHERE trim(text, ' ') <> '' AND ${read_as_date} IS NULL
