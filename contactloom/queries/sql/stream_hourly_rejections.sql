SELECT
    date_trunc('hour', timezone('UTC', coalesce(sent_at, received_at))) AS hour_start,
    route,
    count(*) AS requests,
    count(*) FILTER (NOT valid) AS invalid,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late,
    invalid / requests AS invalid_share
FROM {{validate_requests}}
JOIN (SELECT DISTINCT seq, sent_at, received_at FROM api_requests) USING (seq)
GROUP BY hour_start, route
