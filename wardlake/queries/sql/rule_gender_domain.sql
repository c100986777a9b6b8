FROM (${broken_rules}) WHERE validation_error = 'Invalid gender value'
