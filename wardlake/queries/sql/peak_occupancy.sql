-- A peak begins at an admit or with its month, so the stays in progress are counted just then.
WITH stays AS (FROM admission_valid WHERE discharge_datetime > admit_datetime),
moments AS (
    SELECT tenant_id, admit_datetime AS moment FROM stays
    UNION
    SELECT tenant_id, unnest(generate_series(
        date_trunc('month', min(admit_datetime)), TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
    FROM stays
    GROUP BY tenant_id
),
levels AS (
    SELECT tenant_id, moment, count(*) AS level
    FROM moments JOIN stays USING (tenant_id)
    WHERE admit_datetime <= moment AND moment < discharge_datetime AND moment < '2025-02-01'
    GROUP BY ALL
)
SELECT tenant_id, date_trunc('month', moment)::DATE AS month_start, max(level) AS peak_stays,
       first(moment ORDER BY level DESC, moment) AS peak_ts
FROM levels
GROUP BY ALL
