SELECT text AS admit_datetime, ${read_as_time} AS parsed
FROM (SELECT admit_datetime AS text FROM admission_raw)
