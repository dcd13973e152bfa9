-- uses: run_log_checks
SELECT account_id, resource, output_format, run_id AS prior_run_id,
    run_id NOT IN (SELECT run_id FROM run_log_checks WHERE rule <> 'rows_without_watermark')
        AS prior_sound,
    record_count AS prior_count, most_recent_record_utc AS prior_watermark,
    filters_hash AS prior_hash
FROM run_log
QUALIFY row_number() OVER (
    PARTITION BY account_id, resource, output_format
    ORDER BY run_completed_utc DESC NULLS LAST, run_id DESC
) = 1
