SELECT * EXCLUDE (date_of_birth_raw, validation_status, validation_error)
FROM (${validate_rows})
WHERE validation_status = 'VALID'
