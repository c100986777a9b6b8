SELECT mrn, trim(mrn, ' ') AS clean_mrn, gender, upper(trim(gender, ' ')) AS clean_gender
FROM admission_raw
