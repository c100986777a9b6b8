WITH admission_valid AS (${silver_curate})
FROM (${gold_metrics})
