SELECT tenant_id, department, midnight::DATE AS census_date, count(*) AS occupied_beds
FROM admission_valid, unnest(generate_series(
    admit_datetime::DATE, least(discharge_datetime, TIMESTAMP '2025-01-01'), INTERVAL 1 DAY
)) AS days(midnight)
WHERE midnight >= admit_datetime AND midnight < discharge_datetime
GROUP BY ALL
