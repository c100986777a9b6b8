SELECT text AS date_of_birth, ${read_as_date} AS parsed
FROM (SELECT date_of_birth AS text FROM admission_raw)
