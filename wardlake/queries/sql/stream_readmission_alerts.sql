SELECT tenant_id, mrn, stay.admit_datetime, stay.department,
       max(earlier.discharge_datetime) AS previous_discharge,
       floor(epoch(stay.admit_datetime - previous_discharge) / 3600)::INTEGER AS gap_hours
FROM admission_valid AS stay JOIN admission_valid AS earlier USING (tenant_id, mrn)
WHERE earlier.discharge_datetime >= earlier.admit_datetime
  AND stay.admit_datetime > earlier.discharge_datetime
  AND stay.admit_datetime <= earlier.discharge_datetime + INTERVAL 720 HOUR
GROUP BY tenant_id, mrn, stay.admit_datetime, stay.department
