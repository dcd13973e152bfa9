-- uses: current_lines
SELECT account_id,
    row_number() OVER (account ORDER BY spend DESC, vendor_id)::INTEGER AS spend_rank,
    vendor_id, vendor_name, order_count, spend::DOUBLE AS total_amount,
    CASE WHEN sum(spend) OVER account > 0 THEN spend / sum(spend) OVER account END AS spend_share
FROM (
    SELECT account_id, vendor_id, arg_max(vendor_name, row_id) AS vendor_name,
        count(DISTINCT po_number) AS order_count, sum(amount) AS spend
    FROM current_lines
    WHERE vendor_id IS NOT NULL
    GROUP BY account_id, vendor_id
)
WINDOW account AS (PARTITION BY account_id)
QUALIFY spend_rank <= 5
