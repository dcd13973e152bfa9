-- uses: current_vehicles
SELECT line.row_id, account_id, po_number, po_line_number, vehicle_number, repair_date,
    po_total_line_cost, vehicle.row_id IS NOT NULL AS matched,
    vehicle.vin, asset_type, make_vin, model_vin, model_year, status_code
FROM po_lines AS line
LEFT JOIN current_vehicles AS vehicle USING (account_id, vehicle_number)
