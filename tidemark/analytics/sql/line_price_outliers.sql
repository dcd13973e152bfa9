-- uses: current_lines
SELECT account_id, po_details_id, vendor_id, ata_code, type_, cost,
    count(*) OVER peers AS peer_count, median(cost) OVER peers AS median_cost
FROM current_lines
WHERE ata_code IS NOT NULL AND type_ IS NOT NULL AND isfinite(cost) AND cost > 0
WINDOW peers AS (PARTITION BY ata_code, type_)
QUALIFY peer_count >= 5 AND cost > 3 * median_cost
