-- uses: current_lines
SELECT account_id, vehicle_number, ata_code,
    min(repair_date) AS first_repair_date, max(repair_date) AS last_repair_date,
    count(DISTINCT po_number) AS order_count, count(DISTINCT vendor_id) AS vendor_count,
    sum(amount)::DOUBLE AS total_amount
FROM (
    SELECT *, count(*) FILTER (repair_date > previous_date + INTERVAL 720 HOUR)
        OVER (PARTITION BY account_id, vehicle_number, ata_code ORDER BY repair_date) AS episode
    FROM (
        SELECT *, lag(repair_date)
            OVER (PARTITION BY account_id, vehicle_number, ata_code ORDER BY repair_date)
            AS previous_date
        FROM current_lines
        WHERE vehicle_number <> '00000000' AND ata_code IS NOT NULL AND po_number IS NOT NULL
            AND repair_date IS NOT NULL
    )
)
GROUP BY account_id, vehicle_number, ata_code, episode
HAVING order_count > 1 AND count(DISTINCT repair_date) > 1
