-- uses: usable_readings
SELECT *
FROM (
    SELECT DISTINCT ON (account_id, vehicle_number)
        account_id, vehicle_number, odometer, odometer_date, odometer_source
    FROM usable_readings
    ORDER BY odometer_date DESC
)
FULL JOIN (
    SELECT DISTINCT ON (account_id, vehicle_number)
        account_id, vehicle_number, hour_meter, hour_meter_date, hour_meter_source
    FROM engine_hours
    WHERE vehicle_number IS NOT NULL AND hour_meter IS NOT NULL AND hour_meter_date IS NOT NULL
    ORDER BY hour_meter_date DESC, hour_meter_history_id DESC NULLS LAST, row_id DESC
) USING (account_id, vehicle_number)
