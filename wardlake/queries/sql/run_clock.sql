SELECT tenant_id, TIMESTAMP '2025-01-01' AS clock,
       count(*) FILTER (admit_datetime > TIMESTAMP '2025-01-01') AS future_admits,
       count(*) FILTER (date_of_birth > DATE '2025-01-01') AS future_births
FROM (${cleanse_typed})
GROUP BY tenant_id
