WITH merged AS (${silver_merge})
FROM (WITH admission_valid AS (FROM merged) FROM (${gold_metrics}))
