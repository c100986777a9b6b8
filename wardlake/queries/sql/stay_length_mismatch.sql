SELECT tenant_id, mrn, admit_datetime, length_of_stay_days AS reported_days,
       (discharge_datetime::DATE - admit_datetime::DATE)::INTEGER AS computed_days,
       if(reported_days < 0, 'negative', 'differs') AS problem
FROM admission_valid
WHERE reported_days < 0 OR reported_days <> computed_days
