SELECT * EXCLUDE (date_of_birth_raw) FROM (${validate_rows})
