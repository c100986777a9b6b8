WITH final AS (${silver_curate}),
in_time AS (
    SELECT * EXCLUDE (text)
    FROM (SELECT *, admit_datetime AS text FROM admission_raw)
    WHERE ingest_ts < date_trunc('month', ${read_as_time}) + INTERVAL '1 month 10 days'
),
reported AS (WITH admission_raw AS (FROM in_time) FROM (${silver_curate}))
SELECT tenant_id, date_trunc('month', admit_datetime)::DATE AS admit_month,
       count(reported.ingest_ts) AS first_count, count(final.ingest_ts) AS final_count,
       count(*) FILTER (reported.ingest_ts IS NULL) AS added_count,
       count(*) FILTER (final.ingest_ts IS NULL) AS withdrawn_count,
       count(*) FILTER (reported.ingest_ts IS NOT NULL AND final.ingest_ts IS NOT NULL
                        AND reported.length_of_stay_days IS DISTINCT FROM final.length_of_stay_days)
           AS revised_count
FROM reported FULL JOIN final USING (tenant_id, mrn, admit_datetime)
GROUP BY ALL
