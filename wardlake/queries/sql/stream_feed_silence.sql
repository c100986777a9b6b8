WITH deliveries AS (
    SELECT DISTINCT trim(tenant_id, ' ') AS tenant_id, ingest_ts AS silent_since FROM admission_raw
),
gaps AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY tenant_id ORDER BY silent_since) AS resumed_ts,
           epoch(coalesce(resumed_ts, max(silent_since) OVER ()) - silent_since) / 3600 AS hours
    FROM deliveries
)
SELECT tenant_id, silent_since, resumed_ts, floor(hours)::BIGINT AS silent_hours
FROM gaps
WHERE hours > 168
