-- uses: current_lines
SELECT account_id, vendor_id, invoice_key, count(DISTINCT po_number) AS order_count,
    first_po_number, sum(amount)::DOUBLE AS total_amount,
    sum(if(po_number > first_po_number, amount, 0))::DOUBLE AS repeated_amount
FROM (
    SELECT *, upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
        min(po_number) OVER (PARTITION BY account_id, vendor_id, invoice_key) AS first_po_number
    FROM current_lines
    WHERE vendor_id IS NOT NULL AND po_number IS NOT NULL
)
WHERE invoice_key <> ''
GROUP BY account_id, vendor_id, invoice_key, first_po_number
HAVING order_count > 1
