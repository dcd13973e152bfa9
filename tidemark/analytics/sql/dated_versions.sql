-- One version per vehicle and change date.
SELECT account_id, vehicle_number, last_change_date AS version_date, lessee_code, status_code, email
FROM vehicles
WHERE vehicle_number IS NOT NULL AND last_change_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, vehicle_number, last_change_date
    ORDER BY last_change_record_id DESC NULLS LAST, row_id DESC
) = 1
