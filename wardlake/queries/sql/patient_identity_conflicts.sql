SELECT tenant_id, mrn, count(*) AS admission_count, count(DISTINCT date_of_birth) AS birth_dates,
       count(DISTINCT gender) FILTER (gender <> 'U') AS genders,
       count(DISTINCT lower(patient_last_name)) FILTER (patient_last_name <> '') AS last_names
FROM admission_valid
GROUP BY ALL
HAVING birth_dates > 1 OR genders > 1 OR last_names > 1
