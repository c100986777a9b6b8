-- The cleansed rows in `unjudged`, with their status and errors.
SELECT * EXCLUDE (errors),
       if(errors = '', 'VALID', 'INVALID') AS validation_status,
       errors AS validation_error
FROM (
    SELECT *, concat_ws('; ',
        if(mrn IS NULL OR mrn = '', 'Missing or blank MRN', NULL),
        if(gender NOT IN ('M', 'F', 'O', 'U'), 'Invalid gender value', NULL),
        if(admit_datetime IS NULL, 'Unparseable or missing admit_datetime', NULL),
        if(date_of_birth_raw <> '' AND date_of_birth IS NULL, 'Unparseable date_of_birth', NULL),
        if(admit_datetime > TIMESTAMP '2025-01-01', 'Future admit_datetime', NULL),
        if(date_of_birth > DATE '2025-01-01', 'Future date_of_birth', NULL),
        if(date_of_birth > admit_datetime::DATE, 'date_of_birth is after admit_datetime', NULL),
        if(discharge_datetime < admit_datetime,
           'discharge_datetime is prior to admit_datetime', NULL),
        if(NOT regexp_full_match(admit_diagnosis_code, '|[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?'),
           'Invalid admit_diagnosis_code format (ICD-10)', NULL),
        if(NOT regexp_full_match(discharge_diagnosis_code, '|[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?'),
           'Invalid discharge_diagnosis_code format (ICD-10)', NULL)
    ) AS errors
    FROM unjudged
)
