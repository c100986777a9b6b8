FROM (${broken_rules}) WHERE validation_error = 'Unparseable date_of_birth'
