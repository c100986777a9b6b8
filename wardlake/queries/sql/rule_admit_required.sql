FROM (${broken_rules}) WHERE validation_error = 'Unparseable or missing admit_datetime'
