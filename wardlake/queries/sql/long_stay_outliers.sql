WITH stays AS (
    SELECT tenant_id, mrn, admit_datetime, left(admit_diagnosis_code, 3) AS category,
           length_of_stay_days
    FROM admission_valid
    WHERE admit_diagnosis_code <> '' AND length_of_stay_days >= 0
),
quartiles AS (
    SELECT category, lengths[(len(lengths) + 3) // 4] AS q1,
           lengths[(3 * len(lengths) + 3) // 4] AS q3
    FROM (SELECT category, list_sort(list(length_of_stay_days)) AS lengths FROM stays GROUP BY ALL)
    WHERE len(lengths) >= 20
)
FROM stays JOIN quartiles USING (category)
WHERE length_of_stay_days > q3 + 3 * (q3::BIGINT - q1)
