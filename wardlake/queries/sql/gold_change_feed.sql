WITH merged AS (SELECT * EXCLUDE (merge_action) FROM (${silver_merge})),
was AS (${gold_publish}),
now AS (WITH admission_valid AS (FROM merged) FROM (${gold_publish})),
compared AS (
    SELECT admission_id, coalesce(now.tenant_id, was.tenant_id) AS tenant_id,
           CASE WHEN was.mrn IS NULL THEN 'insert'
                WHEN now.mrn IS NULL THEN 'delete'
                ELSE 'update'
           END AS change_type,
           concat_ws(',',
               if(was.tenant_name IS DISTINCT FROM now.tenant_name, 'tenant_name', NULL),
               if(was.patient_first_name IS DISTINCT FROM now.patient_first_name,
                  'patient_first_name', NULL),
               if(was.patient_last_name IS DISTINCT FROM now.patient_last_name,
                  'patient_last_name', NULL),
               if(was.date_of_birth IS DISTINCT FROM now.date_of_birth, 'date_of_birth', NULL),
               if(was.gender IS DISTINCT FROM now.gender, 'gender', NULL),
               if(was.discharge_datetime IS DISTINCT FROM now.discharge_datetime,
                  'discharge_datetime', NULL),
               if(was.admit_type IS DISTINCT FROM now.admit_type, 'admit_type', NULL),
               if(was.department IS DISTINCT FROM now.department, 'department', NULL),
               if(was.attending_provider_id IS DISTINCT FROM now.attending_provider_id,
                  'attending_provider_id', NULL),
               if(was.admit_diagnosis_code IS DISTINCT FROM now.admit_diagnosis_code,
                  'admit_diagnosis_code', NULL),
               if(was.discharge_diagnosis_code IS DISTINCT FROM now.discharge_diagnosis_code,
                  'discharge_diagnosis_code', NULL),
               if(was.discharge_disposition IS DISTINCT FROM now.discharge_disposition,
                  'discharge_disposition', NULL),
               if(was.length_of_stay_days IS DISTINCT FROM now.length_of_stay_days,
                  'length_of_stay_days', NULL)
           ) AS differing
    FROM was FULL JOIN now USING (admission_id)
)
SELECT admission_id, tenant_id, change_type,
       if(change_type = 'update', differing, '') AS changed_columns
FROM compared
WHERE change_type <> 'update' OR differing <> ''
