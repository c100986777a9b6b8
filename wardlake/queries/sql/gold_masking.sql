WITH readers AS (
    SELECT reader,
           reader IN (SELECT principal FROM group_members WHERE group_name = 'phi_authorized_users')
               AS authorized
    FROM (VALUES ('clinician'), ('analyst')) AS named(reader)
)
SELECT reader, published.* REPLACE (
    if(authorized, mrn, 'REDACTED') AS mrn,
    if(authorized, patient_first_name, 'REDACTED') AS patient_first_name,
    if(authorized, patient_last_name, 'REDACTED') AS patient_last_name,
    if(authorized, date_of_birth, NULL) AS date_of_birth)
FROM readers, (${gold_publish}) AS published
