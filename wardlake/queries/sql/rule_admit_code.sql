FROM (${broken_rules}) WHERE validation_error = 'Invalid admit_diagnosis_code format (ICD-10)'
