-- uses: current_contacts
WITH RECURSIVE links AS (
    SELECT own.account_id, own.employee_id,
        nullif(min(boss.employee_id), own.employee_id) AS supervisor_id
    FROM current_contacts AS own
    LEFT JOIN current_contacts AS boss
        ON boss.account_id = own.account_id AND boss.email_key = own.supervisor_key
    GROUP BY own.account_id, own.employee_id
),
below AS (
    SELECT account_id, employee_id, employee_id AS top_employee_id, 0 AS depth
    FROM links
    WHERE supervisor_id IS NULL
    UNION ALL
    SELECT links.account_id, links.employee_id, top_employee_id, depth + 1
    FROM below
    JOIN links ON links.account_id = below.account_id AND supervisor_id = below.employee_id
)
SELECT *, depth IS NULL AS reaches_loop
FROM links
LEFT JOIN below USING (account_id, employee_id)
