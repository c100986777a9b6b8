WITH stays AS (${named_stays}),
transfers AS (
    SELECT sent.tenant_id AS from_tenant_id, received.tenant_id AS to_tenant_id,
           epoch(received.admit_datetime - sent.discharge_datetime) / 3600 AS gap_hours
    FROM stays AS sent JOIN stays AS received USING (first_name, last_name, date_of_birth)
    WHERE received.tenant_id <> sent.tenant_id AND gap_hours BETWEEN 0 AND 24
    QUALIFY row_number() OVER (PARTITION BY sent.tenant_id, sent.mrn, sent.admit_datetime
                               ORDER BY received.admit_datetime, received.tenant_id) = 1
)
SELECT from_tenant_id, to_tenant_id, count(*) AS transfer_count, avg(gap_hours) AS avg_gap_hours
FROM transfers
GROUP BY ALL
