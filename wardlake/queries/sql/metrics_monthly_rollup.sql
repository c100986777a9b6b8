SELECT CASE grouping(tenant_id, department, admit_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'department' WHEN 3 THEN 'tenant' ELSE 'all'
       END AS level,
       tenant_id, department, admit_month, count(*) AS admission_count,
       count(DISTINCT (tenant_id, mrn)) AS patient_count,
       ${mean_stay_days} AS avg_length_of_stay_days
FROM (SELECT *, date_trunc('month', admit_datetime)::DATE AS admit_month FROM admission_valid)
GROUP BY ROLLUP (tenant_id, department, admit_month)
HAVING count(*) > 0
