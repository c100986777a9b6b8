SELECT sha256('demo||token||' || tenant_id || '||' || mrn) AS patient_token,
       (row_number() OVER (PARTITION BY tenant_id, mrn ORDER BY admit_datetime))::INTEGER
           AS stay_no,
       tenant_id, gender,
       CASE WHEN date_of_birth <= admit_datetime::DATE THEN least(
           90,
           year(admit_datetime) - year(date_of_birth)
               - (strftime(admit_datetime, '%m%d') < strftime(date_of_birth, '%m%d'))::INTEGER)
       END::INTEGER AS age,
       admit_datetime::DATE - shift AS admit_date,
       discharge_datetime::DATE - shift AS discharge_date,
       admit_diagnosis_code, discharge_diagnosis_code, length_of_stay_days
FROM (
    SELECT *, (('0x' || left(sha256('demo||shift||' || tenant_id || '||' || mrn), 8))::BIGINT % 365
               + 1)::INTEGER AS shift
    FROM admission_valid
)
