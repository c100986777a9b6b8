WITH unrepaired AS (${silver_curate}),
repaired AS (
    SELECT * REPLACE (
        replace(replace(trim(date_of_birth, ' '), '/', '-'), 'T', ' ') AS date_of_birth,
        replace(replace(trim(admit_datetime, ' '), '/', '-'), 'T', ' ') AS admit_datetime,
        replace(replace(trim(discharge_datetime, ' '), '/', '-'), 'T', ' ') AS discharge_datetime,
        upper(admit_diagnosis_code) AS admit_diagnosis_code,
        upper(discharge_diagnosis_code) AS discharge_diagnosis_code,
        CASE upper(trim(gender, ' ')) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' ELSE gender END
            AS gender)
    FROM admission_raw
)
FROM (WITH admission_raw AS (FROM repaired) FROM (${silver_curate}))
ANTI JOIN unrepaired USING (tenant_id, mrn, admit_datetime)
