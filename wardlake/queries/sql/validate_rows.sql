WITH unjudged AS (${dedup_latest})
FROM (${verdicts})
