WITH admission_raw AS (${bronze_ingest}), admission_valid AS (${silver_curate})
FROM (${masked_admissions})
