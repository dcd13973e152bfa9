-- uses: scope_codes
SELECT account_id, 'no_codes' AS rule FROM accounts ANTI JOIN scope_codes USING (account_id)
UNION SELECT account_id, 'bad_code' FROM scope_codes WHERE code IS NULL OR length(code) <> 4
UNION SELECT account_id, 'bad_format' FROM accounts WHERE output_format NOT IN ('parquet', 'csv')
UNION SELECT account_id, 'bad_compression' FROM accounts
    WHERE compression NOT IN ('none', 'snappy', 'gzip', 'brotli', 'zstd', 'lz4')
UNION SELECT account_id, 'csv_compression' FROM accounts
    WHERE output_format = 'csv' AND compression <> 'none'
UNION SELECT account_id, 'bad_lookback' FROM accounts WHERE lookback_days < 1
UNION SELECT account_id, 'bad_page_size' FROM accounts WHERE page_size NOT BETWEEN 1 AND 1000
UNION SELECT account_id, 'no_resources' FROM accounts ANTI JOIN resource_configs USING (account_id)
UNION SELECT account_id, rule FROM (
    SELECT account_id, 'unknown_resource' AS rule FROM resource_configs
        WHERE resource IS NULL OR resource NOT IN
            ('vehicles', 'maintenance_purchase_orders', 'contacts', 'odometer', 'engine_hours')
    UNION SELECT account_id, 'repeated_resource' FROM resource_configs
        GROUP BY account_id, resource HAVING count(resource) > 1
    UNION SELECT account_id, 'snapshot_incremental' FROM resource_configs
        WHERE resource IN ('odometer', 'engine_hours') AND incremental
    UNION SELECT account_id, 'filter_not_allowed' FROM resource_configs
        WHERE resource IN ('odometer', 'engine_hours') AND cursor_date IS NOT NULL
            OR resource IN ('maintenance_purchase_orders', 'contacts', 'odometer', 'engine_hours')
                AND status_codes IS NOT NULL
    UNION SELECT account_id, 'bad_status_code'
        FROM (SELECT account_id, resource, unnest(status_codes) AS code FROM resource_configs)
        WHERE resource = 'vehicles' AND (code IS NULL OR code NOT BETWEEN 0 AND 3)
) SEMI JOIN accounts USING (account_id)
