WITH had AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS patients
    FROM (
        SELECT DISTINCT tenant_id, mrn, left(discharge_diagnosis_code, 3) AS category
        FROM admission_valid
        WHERE discharge_diagnosis_code <> ''
    )
),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS patient_count,
           a.patients AS patients_a, b.patients AS patients_b
    FROM had AS a JOIN had AS b USING (tenant_id, mrn)
    WHERE a.category < b.category
    GROUP BY ALL
)
SELECT *, patient_count * (SELECT count(DISTINCT (tenant_id, mrn)) FROM had)
              / (patients_a * patients_b) AS lift
FROM pairs
WHERE patient_count >= 5
