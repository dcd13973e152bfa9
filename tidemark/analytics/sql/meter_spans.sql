-- Each usable odometer and engine-hour reading, with the rise since the one before it.
SELECT account_id, vehicle_number, meter, most_per_day, read_at,
    lag(read_at) OVER readings AS since, value::HUGEINT - lag(value) OVER readings AS rise
FROM (
    SELECT * FROM (
        SELECT account_id, vehicle_number, 'miles' AS meter, 1500 AS most_per_day, row_id,
            odometer AS value, odometer_date AS read_at, odometer_history_id AS history_id
        FROM odometer_readings
        UNION ALL
        SELECT account_id, vehicle_number, 'hours', 24, row_id,
            hour_meter, hour_meter_date, hour_meter_history_id
        FROM engine_hours
    )
    WHERE value IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, vehicle_number, meter, read_at
        ORDER BY history_id DESC NULLS LAST, row_id DESC
    ) = 1
)
WINDOW readings AS (PARTITION BY account_id, vehicle_number, meter ORDER BY read_at)
