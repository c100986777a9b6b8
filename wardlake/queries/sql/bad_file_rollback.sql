WITH bad AS (
    SELECT source_path
    FROM (${judged_copies})
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (validation_status = 'INVALID') > count(*)
),
remaining AS (FROM admission_raw ANTI JOIN bad USING (source_path)),
was AS (FROM (${validate_rows}) SEMI JOIN bad USING (source_path)),
now AS (WITH admission_raw AS (FROM remaining) FROM (${validate_rows}))
SELECT was.tenant_id, was.mrn, was.admit_datetime, was.source_path AS withdrawn_path,
       was.validation_status AS old_status, now.source_path AS restored_path,
       coalesce(now.validation_status, 'REMOVED') AS new_status
FROM was
LEFT JOIN now ON was.tenant_id = now.tenant_id AND was.mrn IS NOT DISTINCT FROM now.mrn
    AND was.admit_datetime IS NOT DISTINCT FROM now.admit_datetime
