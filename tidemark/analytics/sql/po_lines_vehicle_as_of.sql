-- uses: current_lines dated_versions
SELECT line.account_id, po_details_id, line.vehicle_number, repair_date, amount::DOUBLE AS amount,
    version_date, vehicle.lessee_code, status_code, email
FROM current_lines AS line
ASOF LEFT JOIN dated_versions AS vehicle
    ON line.account_id = vehicle.account_id AND line.vehicle_number = vehicle.vehicle_number
        AND repair_date >= version_date
