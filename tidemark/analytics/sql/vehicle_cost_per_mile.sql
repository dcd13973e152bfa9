-- uses: current_lines current_vehicles usable_readings
SELECT *, CASE WHEN miles > 0 THEN total_amount / miles END AS cost_per_mile
FROM (
    SELECT account_id, vehicle_number, asset_type, first_date, last_date, miles,
        sum(if(repair_date > first_date AND repair_date <= last_date, amount, 0))::DOUBLE
            AS total_amount
    FROM (
        SELECT account_id, vehicle_number,
            min(odometer_date) AS first_date, max(odometer_date) AS last_date,
            arg_max(odometer, odometer_date) - arg_min(odometer, odometer_date) AS miles
        FROM usable_readings
        GROUP BY account_id, vehicle_number
        HAVING count(*) > 1
    )
    LEFT JOIN current_vehicles USING (account_id, vehicle_number)
    LEFT JOIN current_lines USING (account_id, vehicle_number)
    GROUP BY ALL
)
