SELECT admit_diagnosis_code,
       regexp_full_match(admit_diagnosis_code, '[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?')
           AS well_formed,
       count(*) AS count
FROM (${cleanse_typed})
GROUP BY ALL
