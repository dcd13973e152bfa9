-- The newest version of each order line, with its cost in exact cents.
SELECT *,
    if(abs(po_total_line_cost) < 1e12, po_total_line_cost, 0)
        ::VARCHAR::DECIMAL(38, 22)::DECIMAL(15, 2) AS amount
FROM po_lines
WHERE po_details_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, po_details_id
    ORDER BY last_change_date DESC NULLS LAST, last_change_record_id DESC NULLS LAST, row_id DESC
) = 1
