WITH claims AS (
    SELECT upper(trim(tenant_id, ' ')) AS tenant_id, source_path,
           upper(trim(source_file_tenant_id, ' ')) AS owner_tenant_id, mrn, admit_datetime
    FROM admission_raw
),
checked AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, source_path) AS row_count,
           EXISTS (FROM claims AS other
                   WHERE other.tenant_id = claims.owner_tenant_id AND other.mrn = claims.mrn
                     AND other.admit_datetime = claims.admit_datetime) AS at_owner
    FROM claims
)
SELECT tenant_id, source_path, owner_tenant_id, row_count, count(*) AS owner_rows,
       count(*) FILTER (at_owner) AS rows_also_at_owner
FROM checked
WHERE owner_tenant_id <> tenant_id
  AND owner_tenant_id IN (SELECT upper(trim(tenant_id, ' ')) FROM tenant_config)
GROUP BY tenant_id, source_path, owner_tenant_id, row_count
HAVING 2 * count(*) > row_count
