WITH RECURSIVE identities AS (
    SELECT DISTINCT {tenant_id: tenant_id, mrn: mrn} AS record, first_name, last_name, date_of_birth
    FROM (${named_stays})
),
links AS (
    SELECT DISTINCT a.record AS source, b.record AS target
    FROM identities AS a JOIN identities AS b USING (first_name, last_name, date_of_birth)
),
reachable(record, other) AS (
    SELECT DISTINCT {tenant_id: tenant_id, mrn: mrn}, {tenant_id: tenant_id, mrn: mrn}
    FROM admission_valid
    UNION
    SELECT record, target FROM reachable JOIN links ON other = source
)
SELECT record.tenant_id, record.mrn, min(other).tenant_id AS person_tenant_id,
       min(other).mrn AS person_mrn, count(*) AS record_count,
       count(DISTINCT other.tenant_id) AS tenant_count
FROM reachable
GROUP BY ALL
