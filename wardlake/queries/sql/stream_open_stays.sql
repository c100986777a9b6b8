SELECT tenant_id, department, count(*) AS open_stays, min(admit_datetime) AS oldest_admit
FROM (${silver_curate})
WHERE discharge_datetime IS NULL
GROUP BY ALL
