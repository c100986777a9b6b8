SELECT tenant_id, mrn, admit_datetime, count(*) AS count
FROM admission_raw
GROUP BY ALL
HAVING count(*) > 1
