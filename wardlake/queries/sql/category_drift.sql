WITH stays AS (
    SELECT tenant_id, column_name, value, date_trunc('quarter', admit_datetime)::DATE AS quarter
    FROM admission_valid
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (admit_type, department, discharge_disposition))
),
counts AS (
    SELECT tenant_id, column_name, quarter_start, value,
           count(*) FILTER (quarter = quarter_start) AS now,
           count(*) FILTER (quarter < quarter_start) AS was
    FROM stays, unnest([quarter, (quarter + INTERVAL 3 MONTH)::DATE]) AS served(quarter_start)
    GROUP BY ALL
),
shares AS (
    SELECT *, now / sum(now) OVER pair - was / sum(was) OVER pair AS change
    FROM counts
    WINDOW pair AS (PARTITION BY tenant_id, column_name, quarter_start)
)
SELECT tenant_id, column_name, quarter_start, sum(now)::BIGINT AS stay_count,
       sum(was)::BIGINT AS previous_count, sum(abs(change)) / 2 AS distance,
       count(*) FILTER (was = 0) AS new_values, count(*) FILTER (now = 0) AS vanished_values
FROM shares
GROUP BY ALL
HAVING stay_count > 0 AND previous_count > 0
