WITH stays AS (
    SELECT tenant_id, (min(ingest_ts)::DATE - admit_datetime::DATE)::INTEGER AS days
    FROM (${keyed_copies})
    GROUP BY tenant_id, mrn, admit_datetime
),
tenants AS (
    SELECT tenant_id, count(*) AS stay_count, count(*) FILTER (days < 0) AS early_count,
           count(*) FILTER (days > 30) AS late_count,
           list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM stays
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_days,
       lags[(95 * len(lags) + 99) // 100] AS p95_lag_days, lags[-1] AS max_lag_days
FROM tenants
