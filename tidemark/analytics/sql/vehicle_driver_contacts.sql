-- uses: current_vehicles current_contacts
SELECT account_id, vehicle_number, email_key AS driver_email,
    count(employee_id) OVER matches AS match_count,
    employee_id, contact.cell_phone, cell_accepts_text,
    CASE WHEN employee_id IS NOT NULL
        THEN termination_date IS NOT NULL OR deactivation_date IS NOT NULL
    END AS driver_left
FROM current_vehicles
LEFT JOIN current_contacts AS contact USING (account_id, email_key)
WHERE status_code = 1
WINDOW matches AS (PARTITION BY account_id, vehicle_number)
QUALIFY row_number()
    OVER (matches ORDER BY contact.last_change_date DESC NULLS LAST, contact.row_id DESC) = 1
