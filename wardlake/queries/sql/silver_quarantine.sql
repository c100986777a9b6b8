FROM (${validate_rows})
WHERE validation_status = 'INVALID'
