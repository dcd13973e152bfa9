-- Each account's lessee codes and parent code, stripped and in upper case.
SELECT DISTINCT account_id, upper(code) AS code
FROM (
    SELECT account_id, is_parent,
        regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS code
    FROM (
        SELECT account_id, false AS is_parent, unnest(lessee_codes) AS raw FROM accounts
        UNION ALL
        SELECT account_id, true, organization_id FROM accounts
    )
)
WHERE NOT is_parent OR code <> ''
