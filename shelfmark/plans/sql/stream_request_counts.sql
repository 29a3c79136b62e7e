SELECT to_timestamp(floor(epoch_us(requested_at) / 3600e6) * 3600) AS hour_start, query_id,
       count(DISTINCT request_id) AS n_requests, status IS NOT DISTINCT FROM 'found' AS answered
FROM app_requests
LEFT JOIN resolve_seed USING (query_id)
WHERE query_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
