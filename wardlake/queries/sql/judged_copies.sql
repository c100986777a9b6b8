-- Every raw row with its verdict, before deduplication.
WITH unjudged AS (${cleanse_typed})
FROM (${verdicts})
