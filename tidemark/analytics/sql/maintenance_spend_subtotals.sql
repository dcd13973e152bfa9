-- uses: current_lines
SELECT
    CASE grouping(account_id, repair_month, repair_system)
        WHEN 0 THEN 'system' WHEN 1 THEN 'month' WHEN 3 THEN 'account' ELSE 'total'
    END AS level,
    account_id, repair_month, repair_system, count(*) AS line_count,
    count(DISTINCT order_name) AS order_count, sum(amount)::DOUBLE AS total_amount
FROM (
    SELECT account_id, date_trunc('month', repair_date AT TIME ZONE 'UTC')::DATE AS repair_month,
        left(ata_code, 2) AS repair_system, account_id || '/' || po_number AS order_name, amount
    FROM current_lines
)
GROUP BY ROLLUP (account_id, repair_month, repair_system)
HAVING count(*) > 0
