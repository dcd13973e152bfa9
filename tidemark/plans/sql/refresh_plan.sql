-- uses: planned_feeds
SELECT account_id, resource, mode, blocked, cursor_date, floor_utc, lookback_days,
    CASE WHEN mode = 'steady' THEN prior_watermark END AS prior_watermark, anchor, window_start,
    strftime(
        if(mode = 'full_refresh', cursor_date, window_start) AT TIME ZONE 'UTC',
        '%Y-%m-%dT%H:%M:%S.%gZ'
    ) AS request_cursor
FROM planned_feeds
