SELECT count(*) AS rows_before, count(DISTINCT (tenant_id, mrn, admit_datetime)) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM (${cleanse_typed})
