-- uses: scope_codes config_checks
SELECT account_id, code AS lessee_code, max(place) IS NOT NULL AS in_scope,
    max(place)::INTEGER AS scope_position,
    count(*) FILTER (source = 'vehicles') AS vehicle_rows,
    count(*) FILTER (source = 'lines') AS line_rows
FROM (
    SELECT account_id, code, 'scope' AS source,
        row_number() OVER (PARTITION BY account_id ORDER BY code) AS place
    FROM scope_codes
    UNION ALL SELECT account_id, lessee_code, 'vehicles', NULL FROM vehicles
    UNION ALL SELECT account_id, lessee_code, 'lines', NULL FROM po_lines
)
SEMI JOIN accounts USING (account_id)
ANTI JOIN config_checks USING (account_id)
GROUP BY account_id, code
