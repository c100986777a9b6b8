SELECT *, (rank() OVER (ORDER BY count DESC))::INTEGER AS position FROM (${errors_ranked})
