WITH stays AS (
    SELECT admission_id, tenant_id, date_trunc('quarter', admit_datetime)::DATE AS quarter_start
    FROM (${gold_publish})
)
SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / ceil(stratum_size / 50) AS weight
FROM stays
WINDOW stratum AS (PARTITION BY tenant_id, quarter_start)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1' || admission_id))
    <= ceil(stratum_size / 50)
