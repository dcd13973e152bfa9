-- uses: planned_feeds
SELECT account_id, resource, coalesce(row_count, 0) AS stored_count, stored_watermark,
    prior_run_id AS run_id, prior_count AS logged_count, prior_watermark AS logged_watermark,
    CASE WHEN prior_run_id IS NULL THEN if(row_count IS NULL, 'new', 'unrecorded')
        WHEN row_count IS NULL THEN 'data_missing'
        WHEN row_count = prior_count AND stored_watermark IS NOT DISTINCT FROM prior_watermark
            THEN 'consistent'
        ELSE 'mismatch'
    END AS state
FROM planned_feeds
LEFT JOIN (
    SELECT account_id, resource, count(*) AS row_count, max(last_change_date) AS stored_watermark
    FROM (
        SELECT account_id, 'vehicles' AS resource, last_change_date FROM vehicles
        UNION ALL SELECT account_id, 'maintenance_purchase_orders', last_change_date FROM po_lines
        UNION ALL SELECT account_id, 'contacts', last_change_date FROM contacts
        UNION ALL SELECT account_id, 'odometer', NULL FROM odometer_readings
        UNION ALL SELECT account_id, 'engine_hours', NULL FROM engine_hours
    )
    GROUP BY ALL
) USING (account_id, resource)
WHERE output_format = 'parquet'
