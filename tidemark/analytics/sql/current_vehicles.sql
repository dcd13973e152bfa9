-- The newest version of each vehicle, with its email in comparable form.
SELECT *,
    nullif(lower(
        regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    ), '') AS email_key
FROM vehicles
WHERE vehicle_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, vehicle_number
    ORDER BY last_change_date DESC NULLS LAST, last_change_record_id DESC NULLS LAST, row_id DESC
) = 1
