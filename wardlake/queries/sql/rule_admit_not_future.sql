FROM (${broken_rules}) WHERE validation_error = 'Future admit_datetime'
