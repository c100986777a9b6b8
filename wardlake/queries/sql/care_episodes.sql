WITH stays AS (
    SELECT *, greatest(admit_datetime, discharge_datetime) AS ended FROM admission_valid
),
marked AS (
    SELECT *, admit_datetime > max(ended) OVER (
        PARTITION BY tenant_id, mrn ORDER BY admit_datetime
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM stays
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY tenant_id, mrn ORDER BY admit_datetime)
        AS episode
    FROM marked
)
SELECT tenant_id, mrn, min(admit_datetime) AS episode_start, max(ended) AS episode_end,
       count(*) AS stay_count, first(department ORDER BY admit_datetime) AS first_department,
       last(department ORDER BY admit_datetime) AS last_department
FROM numbered
GROUP BY tenant_id, mrn, episode
