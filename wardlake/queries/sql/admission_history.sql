WITH loads AS (
    SELECT *, (discharge_datetime, department, attending_provider_id, discharge_diagnosis_code,
               discharge_disposition, length_of_stay_days) AS tracked
    FROM (${keyed_copies})
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, mrn, admit_datetime, ingest_ts ORDER BY ${copy_precedence}) = 1
),
versions AS (
    FROM loads
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY tenant_id, mrn, admit_datetime ORDER BY ingest_ts)
)
SELECT tenant_id, mrn, admit_datetime, (row_number() OVER stay)::INTEGER AS version_no,
       ingest_ts AS valid_from, lead(ingest_ts) OVER stay AS valid_to, discharge_datetime,
       department, attending_provider_id, discharge_diagnosis_code, discharge_disposition,
       length_of_stay_days
FROM versions
WINDOW stay AS (PARTITION BY tenant_id, mrn, admit_datetime ORDER BY ingest_ts)
