-- uses: current_lines usable_readings
SELECT line.account_id, po_details_id, line.vehicle_number, repair_date,
    earlier.odometer_date AS before_date, later.odometer_date AS after_date,
    earlier.odometer + (later.odometer::DOUBLE - earlier.odometer)
        * (epoch_us(repair_date) - epoch_us(before_date))
        / greatest(epoch_us(after_date) - epoch_us(before_date), 1) AS estimated_odometer,
    line.odometer AS reported_odometer
FROM current_lines AS line
ASOF JOIN usable_readings AS earlier
    ON line.account_id = earlier.account_id AND line.vehicle_number = earlier.vehicle_number
        AND repair_date >= earlier.odometer_date
ASOF JOIN usable_readings AS later
    ON line.account_id = later.account_id AND line.vehicle_number = later.vehicle_number
        AND repair_date <= later.odometer_date
