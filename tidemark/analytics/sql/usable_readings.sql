-- The complete odometer readings, one per vehicle and instant.
SELECT *
FROM odometer_readings
WHERE vehicle_number IS NOT NULL AND odometer IS NOT NULL AND odometer_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, vehicle_number, odometer_date
    ORDER BY odometer_history_id DESC NULLS LAST, row_id DESC
) = 1
