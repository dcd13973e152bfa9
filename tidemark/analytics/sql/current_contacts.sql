-- The newest version of each contact, with both emails in comparable form.
SELECT *,
    nullif(lower(
        regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    ), '') AS email_key,
    nullif(lower(
        regexp_replace(supervisor_email,
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    ), '') AS supervisor_key
FROM contacts
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, employee_id
    ORDER BY last_change_date DESC NULLS LAST, last_change_record_id DESC NULLS LAST, row_id DESC
) = 1
