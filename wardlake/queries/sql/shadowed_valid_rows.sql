WITH best AS (
    SELECT tenant_id, mrn, admit_datetime, count(*) AS valid_copies,
           last(source_path ORDER BY ingest_ts, source_path) AS best_valid_path,
           max(ingest_ts) AS best_valid_ingest_ts
    FROM (${judged_copies})
    WHERE validation_status = 'VALID'
    GROUP BY ALL
)
SELECT tenant_id, mrn, admit_datetime, source_path AS winner_path, validation_error, valid_copies,
       best_valid_path, best_valid_ingest_ts
FROM (${silver_quarantine}) JOIN best USING (tenant_id, mrn, admit_datetime)
