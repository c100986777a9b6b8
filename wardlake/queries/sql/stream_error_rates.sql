SELECT tenant_id, (ingest_ts::DATE - days_back::INTEGER)::TIMESTAMP AS window_start,
       count(*) AS row_count, count(*) FILTER (validation_status = 'INVALID') AS invalid_count,
       invalid_count / row_count AS invalid_rate,
       row_count >= 20 AND 5 * invalid_count > row_count AS alert
FROM (${judged_copies}), range(7) AS offsets(days_back)
GROUP BY tenant_id, window_start
