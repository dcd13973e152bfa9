-- uses: planned_feeds
SELECT account_id, resource, floor_utc, anchor, prior_watermark AS gap_start,
    window_start AS gap_end, window_start > prior_watermark AS skips_new_changes
FROM planned_feeds
WHERE mode = 'steady' AND blocked IS NULL AND floor_utc > anchor
