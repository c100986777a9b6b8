SELECT 'by_department' AS metric_type, * RENAME (department AS dimension)
FROM (${metrics_by_department})
UNION ALL
SELECT 'by_admit_type', *, NULL, NULL FROM (${metrics_by_admit_type})
UNION ALL
SELECT 'by_discharge_disposition', *, NULL, NULL, NULL FROM (${metrics_by_disposition})
