FROM (${gold_publish}) ORDER BY admission_id LIMIT 10
