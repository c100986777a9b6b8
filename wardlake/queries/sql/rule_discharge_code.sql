FROM (${broken_rules}) WHERE validation_error = 'Invalid discharge_diagnosis_code format (ICD-10)'
