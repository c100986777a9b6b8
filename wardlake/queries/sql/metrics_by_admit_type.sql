SELECT tenant_id, tenant_name, admit_type, count(*) AS admission_count,
       ${mean_stay_days} AS avg_length_of_stay_days
FROM admission_valid
GROUP BY ALL
