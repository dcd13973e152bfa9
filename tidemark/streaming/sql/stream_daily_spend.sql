-- uses: current_lines
SELECT account_id, (repair_date AT TIME ZONE 'UTC')::DATE AS repair_day, count(*) AS line_count,
    sum(amount)::DOUBLE AS total_amount
FROM current_lines
GROUP BY ALL
