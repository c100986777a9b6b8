WITH classes AS (
    SELECT tenant_id, count(*) AS stays, count(DISTINCT mrn) AS size
    FROM admission_valid
    GROUP BY tenant_id, gender, department, date_trunc('month', admit_datetime)
)
SELECT tenant_id, sum(stays)::BIGINT AS admission_count, count(*) AS class_count,
       sum(if(size = 1, stays, 0))::BIGINT AS unique_admissions,
       sum(if(size < 5, stays, 0))::BIGINT AS at_risk_admissions,
       at_risk_admissions / admission_count AS at_risk_share, min(size) AS min_class_size
FROM classes
GROUP BY tenant_id
