SELECT tenant_id, year(admit_datetime)::INTEGER AS admit_year, count(*) AS row_count,
       min(admit_datetime) AS first_admit, max(admit_datetime) AS last_admit,
       coalesce(sum(length_of_stay_days), 0)::BIGINT AS total_stay_days,
       count(*) FILTER (department IS NULL) AS null_departments,
       coalesce(sum(length(discharge_disposition)), 0)::BIGINT AS disposition_chars
FROM admission_valid
GROUP BY ALL
