SELECT run_id, rule, account_id, resource
FROM (
    SELECT *, unnest([
        CASE WHEN engine_version IS NULL OR run_mode IS NULL OR run_started_utc IS NULL
            OR run_completed_utc IS NULL OR record_count IS NULL OR filters_hash IS NULL
            THEN 'missing_value' END,
        CASE WHEN run_mode NOT IN ('full_refresh', 'incremental')
            OR output_format NOT IN ('parquet', 'csv')
            OR compression NOT IN ('snappy', 'gzip', 'brotli', 'zstd', 'lz4') THEN 'bad_label' END,
        CASE WHEN run_completed_utc < run_started_utc THEN 'ends_before_start' END,
        CASE WHEN record_count < 0 THEN 'negative_count' END,
        CASE WHEN record_count = 0 AND most_recent_record_utc IS NOT NULL
            THEN 'watermark_without_rows' END,
        CASE WHEN record_count > 0 AND most_recent_record_utc IS NULL
            AND resource IN ('vehicles', 'maintenance_purchase_orders', 'contacts')
            THEN 'rows_without_watermark' END,
        CASE WHEN NOT regexp_full_match(filters_hash, '[0-9a-f]{64}') THEN 'bad_hash' END
    ]) AS rule
    FROM run_log
)
WHERE rule IS NOT NULL
