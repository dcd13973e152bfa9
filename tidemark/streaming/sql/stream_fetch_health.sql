SELECT resource, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS responses,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL OR http_status BETWEEN 500 AND 599) AS transient_errors,
    responses - succeeded - rate_limited - transient_errors AS fatal_errors
FROM (SELECT DISTINCT response_id, resource, fetched_at, attempt, http_status FROM api_pages)
WHERE resource IN
    ('vehicles', 'maintenance_purchase_orders', 'contacts', 'odometer', 'engine_hours')
GROUP BY resource, hour_start
