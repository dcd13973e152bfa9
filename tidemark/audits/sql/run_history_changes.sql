-- uses: run_log_checks
SELECT run_id, account_id, resource, output_format,
    lag(run_id) OVER runs AS previous_run_id,
    record_count - lag(record_count) OVER runs AS count_change,
    (epoch_us(run_started_utc) - epoch_us(lag(run_completed_utc) OVER runs)) // 1000000
        AS idle_seconds,
    CASE sign(epoch_us(most_recent_record_utc) - epoch_us(lag(most_recent_record_utc) OVER runs))
        WHEN 1 THEN 'forward' WHEN -1 THEN 'backward' WHEN 0 THEN 'same'
    END AS watermark_move,
    lead(run_id) OVER runs IS NULL AS is_latest
FROM run_log
WHERE run_id NOT IN (SELECT run_id FROM run_log_checks WHERE rule <> 'rows_without_watermark')
WINDOW runs AS (PARTITION BY account_id, resource, output_format ORDER BY run_completed_utc, run_id)
