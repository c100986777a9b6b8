SELECT trim(tenant_id, ' ') AS tenant_id, column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN trim(text, ' ') = '' THEN 'blank'
            WHEN if(column_name = 'date_of_birth', ${read_as_date}, ${read_as_time}) IS NULL
            THEN 'unparsed'
            ELSE left(if(text[3] = '-', 'dd-MM-yyyy', 'yyyy-MM-dd') || ' HH:mm:ss', length(text))
       END AS value_format,
       count(*) AS row_count, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM admission_raw
UNPIVOT INCLUDE NULLS (text FOR column_name IN (date_of_birth, admit_datetime, discharge_datetime))
GROUP BY ALL
