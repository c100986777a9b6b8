-- The stays that give a birth date and both names.
SELECT *, lower(patient_first_name) AS first_name, lower(patient_last_name) AS last_name
FROM admission_valid
WHERE date_of_birth IS NOT NULL AND patient_first_name <> '' AND patient_last_name <> ''
