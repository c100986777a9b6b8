SELECT * EXCLUDE (date_of_birth_raw) FROM (${cleanse_typed})
