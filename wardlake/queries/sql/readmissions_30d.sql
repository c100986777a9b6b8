SELECT tenant_id, department, date_trunc('month', discharge_datetime)::DATE AS discharge_month,
       count(*) AS discharge_count, count(*) FILTER (readmitted) AS readmitted_count,
       count(*) FILTER (readmitted) / count(*) AS readmission_rate
FROM (${discharge_outcomes})
GROUP BY ALL
