SELECT tenant_id, attending_provider_id, count(*) AS stay_count,
       sum(length_of_stay_days)::BIGINT AS observed_days, sum(expected) AS expected_days,
       observed_days / nullif(expected_days, 0) AS ratio
FROM (
    SELECT *, avg(length_of_stay_days) OVER (PARTITION BY left(admit_diagnosis_code, 3)) AS expected
    FROM admission_valid
    WHERE length_of_stay_days >= 0
)
WHERE attending_provider_id <> ''
GROUP BY tenant_id, attending_provider_id
