FROM (${broken_rules}) WHERE validation_error = 'Missing or blank MRN'
