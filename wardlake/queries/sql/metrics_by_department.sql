SELECT tenant_id, tenant_name, department, count(*) AS admission_count,
       ${mean_stay_days} AS avg_length_of_stay_days,
       min(length_of_stay_days) AS min_length_of_stay_days,
       max(length_of_stay_days) AS max_length_of_stay_days
FROM admission_valid
GROUP BY ALL
