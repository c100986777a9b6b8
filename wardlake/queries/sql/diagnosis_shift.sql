SELECT *, admission_count / sum(admission_count) OVER (PARTITION BY admit_category) AS share
FROM (
    SELECT left(admit_diagnosis_code, 3) AS admit_category,
           left(discharge_diagnosis_code, 3) AS discharge_category, count(*) AS admission_count,
           count(*) FILTER (admit_diagnosis_code = discharge_diagnosis_code) AS same_code_count
    FROM admission_valid
    WHERE admit_diagnosis_code <> '' AND discharge_diagnosis_code <> ''
    GROUP BY ALL
)
