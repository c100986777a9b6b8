-- The properly discharged stays, and whether the patient came back within 30 days.
SELECT *, EXISTS (
    FROM admission_valid AS later
    WHERE later.tenant_id = stay.tenant_id AND later.mrn = stay.mrn
      AND later.admit_datetime > stay.discharge_datetime
      AND later.admit_datetime <= stay.discharge_datetime + INTERVAL 720 HOUR
) AS readmitted
FROM admission_valid AS stay
WHERE discharge_datetime >= admit_datetime
