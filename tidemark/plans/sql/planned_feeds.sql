-- uses: config_checks prior_run
-- Each entry of a valid account with its prior run, filters, mode and window.
SELECT *,
    CASE WHEN epoch_us(cursor_date) % 1000000 = 0
        THEN strftime(cursor_date AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%SZ"')
        ELSE coalesce(strftime(cursor_date AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%fZ"'), 'null')
    END AS cursor_json,
    CASE WHEN resource IN ('odometer', 'engine_hours') THEN '{}'
        WHEN resource = 'vehicles' THEN '{"last_change_date":' || cursor_json
            || ',"sold_date_code":' || if(list_contains(status_codes, 3), '5', 'null')
            || ',"status_codes":' || coalesce(replace(status_codes::VARCHAR, ' ', ''), 'null')
            || '}'
        ELSE '{"last_change_date":' || cursor_json || '}'
    END AS canonical_filters,
    CASE WHEN incremental IS NOT TRUE THEN 'full_refresh'
        WHEN prior_run_id IS NULL THEN 'bootstrap'
        ELSE 'steady'
    END AS mode,
    CASE WHEN mode <> 'steady' THEN NULL
        WHEN NOT prior_sound THEN 'bad_run_record'
        WHEN prior_hash <> sha256(canonical_filters) THEN 'filter_changed'
        WHEN prior_watermark IS NULL THEN 'no_watermark'
    END AS blocked,
    CASE WHEN mode = 'steady' THEN prior_watermark - to_hours(24 * lookback_days) END AS anchor,
    CASE WHEN mode <> 'full_refresh' AND blocked IS NULL
        THEN date_trunc('millisecond', greatest(cursor_date, floor_utc, anchor))
    END AS window_start
FROM (
    SELECT account_id, resource, incremental, cursor_date, status_codes,
        coalesce(output_format, 'parquet') AS output_format,
        coalesce(lookback_days, 7) AS lookback_days,
        earliest_date::TIMESTAMP AT TIME ZONE 'UTC' AS floor_utc
    FROM resource_configs
    JOIN accounts USING (account_id)
    ANTI JOIN config_checks USING (account_id)
)
LEFT JOIN prior_run USING (account_id, resource, output_format)
