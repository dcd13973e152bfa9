-- uses: usable_readings
SELECT *, if(odometer < previous_odometer, 'rollback', 'jump') AS anomaly
FROM (
    SELECT row_id, account_id, vehicle_number, odometer_date, odometer,
        lag(odometer_date) OVER readings AS previous_date,
        lag(odometer) OVER readings AS previous_odometer
    FROM usable_readings
    WINDOW readings AS (PARTITION BY account_id, vehicle_number ORDER BY odometer_date)
)
WHERE odometer::HUGEINT - previous_odometer
    NOT BETWEEN 0 AND 1500 * ceil((epoch_us(odometer_date) - epoch_us(previous_date)) / 86400e6)
