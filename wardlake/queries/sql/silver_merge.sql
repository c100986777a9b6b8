WITH winners AS (${validate_rows}),
matched AS (
    SELECT winners.*, stored.mrn IS NOT NULL AS is_stored
    FROM winners LEFT JOIN admission_valid AS stored USING (tenant_id, mrn, admit_datetime)
    WHERE stored.mrn IS NULL
       OR (winners.ingest_ts, winners.source_path) > (stored.ingest_ts, stored.source_path)
)
SELECT * EXCLUDE (date_of_birth_raw, validation_status, validation_error, is_stored),
       if(is_stored, 'updated', 'inserted') AS merge_action
FROM matched
WHERE validation_status = 'VALID'
UNION ALL
SELECT *, 'kept' FROM admission_valid ANTI JOIN matched USING (tenant_id, mrn, admit_datetime)
