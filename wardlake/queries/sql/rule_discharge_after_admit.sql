FROM (${broken_rules}) WHERE validation_error = 'discharge_datetime is prior to admit_datetime'
