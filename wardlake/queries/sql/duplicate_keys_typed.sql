SELECT tenant_id, mrn, admit_datetime, count(*) AS count
FROM (${cleanse_typed})
GROUP BY ALL
HAVING count(*) > 1
