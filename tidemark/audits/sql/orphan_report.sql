SELECT table_name, account_id, count(*) AS row_count,
    count(*) - count(vehicle_number) AS unnumbered_rows,
    count(vehicle_number) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT vehicle_number) FILTER (known IS NULL) AS orphan_vehicles
FROM (
    SELECT 'po_lines' AS table_name, account_id, vehicle_number FROM po_lines
    UNION ALL SELECT 'odometer_readings', account_id, vehicle_number FROM odometer_readings
    UNION ALL SELECT 'engine_hours', account_id, vehicle_number FROM engine_hours
)
LEFT JOIN (SELECT DISTINCT account_id, vehicle_number, true AS known FROM vehicles)
    USING (account_id, vehicle_number)
GROUP BY table_name, account_id
