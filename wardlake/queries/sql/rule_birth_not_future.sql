FROM (${broken_rules}) WHERE validation_error = 'Future date_of_birth'
