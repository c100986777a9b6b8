SELECT length_of_stay_days AS stay_days, admit_datetime::DATE AS admit_date,
       admit_datetime::VARCHAR AS admit_text
FROM (${cleanse_typed})
