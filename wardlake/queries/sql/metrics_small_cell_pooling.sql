WITH stays AS (
    SELECT 'by_' || column_name AS metric_type, tenant_id, dimension, length_of_stay_days,
           count(*) OVER (PARTITION BY column_name, tenant_id, dimension) AS size
    FROM admission_valid
    UNPIVOT INCLUDE NULLS (
        dimension FOR column_name IN (department, admit_type, discharge_disposition))
    QUALIFY count(*) OVER (PARTITION BY column_name, tenant_id) >= 11
),
marked AS (
    SELECT *, size < 11 OR (
        count(*) FILTER (size < 11) OVER (PARTITION BY metric_type, tenant_id) BETWEEN 1 AND 10
        AND rank() OVER (
            PARTITION BY metric_type, tenant_id, size < 11 ORDER BY size, dimension) = 1
    ) AS pooled
    FROM stays
)
SELECT metric_type, tenant_id, pooled, if(pooled, NULL, dimension) AS dimension,
       count(*) AS admission_count, ${mean_stay_days} AS avg_length_of_stay_days
FROM marked
GROUP BY ALL
