WITH codes AS (
    SELECT tenant_id, year(admit_datetime)::INTEGER AS admit_year, discharge_diagnosis_code,
           count(*) AS admission_count
    FROM admission_valid
    WHERE discharge_diagnosis_code <> ''
    GROUP BY ALL
)
SELECT tenant_id, admit_year,
       (row_number() OVER (tenant_year ORDER BY admission_count DESC, discharge_diagnosis_code)
       )::INTEGER AS position,
       discharge_diagnosis_code, admission_count,
       admission_count / sum(admission_count) OVER tenant_year AS share
FROM codes
WINDOW tenant_year AS (PARTITION BY tenant_id, admit_year)
QUALIFY position <= 10
