FROM (${broken_rules}) WHERE validation_error = 'date_of_birth is after admit_datetime'
