SELECT tenant_id, attending_provider_id, ${mean_stay_days} AS avg_length_of_stay_days
FROM admission_valid
GROUP BY ALL
