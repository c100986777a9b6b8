WITH converted AS (
    SELECT 'date_of_birth' AS column_name, 'date' AS expected_type, count(*) AS lost_values
    FROM (${unparsed_birth_dates})
    UNION ALL
    SELECT 'admit_datetime', 'timestamp', count(*) FROM (${unparsed_admit_times})
    UNION ALL
    SELECT 'discharge_datetime', 'timestamp',
           count(*) FILTER (trim(text, ' ') <> '' AND ${read_as_time} IS NULL)
    FROM (SELECT discharge_datetime AS text FROM admission_raw)
    UNION ALL
    SELECT 'length_of_stay_days', 'int',
           count(*) FILTER (trim(length_of_stay_days, ' ') <> '')
               - (SELECT count(length_of_stay_days) FROM (${cleanse_typed}))
    FROM admission_raw
),
stored AS (
    SELECT column_name, if(column_type = 'VARCHAR', 'string', lower(column_type)) AS actual_type
    FROM (DESCRIBE admission_raw)
)
SELECT column_name, coalesce(converted.expected_type, actual_type) AS expected_type, actual_type,
       if(converted.expected_type IS NULL, 'ok', 'wrong_type') AS status,
       coalesce(lost_values, 0) AS lost_values
FROM stored LEFT JOIN converted USING (column_name)
