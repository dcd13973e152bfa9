-- uses: current_lines
SELECT account_id, po_number, count(*) AS line_count, sum(amount)::DOUBLE AS total_amount,
    sum(if(type_ = 'L', amount, 0))::DOUBLE AS labour_amount,
    count(DISTINCT vehicle_number) AS vehicle_count,
    min(repair_date) AS first_repair_date, max(last_change_date) AS last_change_date
FROM current_lines
WHERE po_number IS NOT NULL
GROUP BY account_id, po_number
