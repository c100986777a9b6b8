SELECT error, count(*) AS count FROM (${explode_errors}) GROUP BY ALL ORDER BY count DESC, error
