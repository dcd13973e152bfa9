-- uses: current_lines current_vehicles meter_spans
WITH months AS (
    SELECT account_id, vehicle_number,
        unnest(generate_series(date_trunc('month', min(dated)), max(dated), INTERVAL 1 MONTH))
            AS month
    FROM (
        SELECT account_id, vehicle_number, read_at AS dated FROM meter_spans
        UNION ALL
        SELECT account_id, vehicle_number, repair_date FROM current_lines
    )
    GROUP BY account_id, vehicle_number
), shares AS (
    SELECT account_id, vehicle_number, month, meter,
        epoch_us(least(read_at, month + INTERVAL 1 MONTH))
            - epoch_us(greatest(since, month)) AS part,
        rise::DOUBLE * part / (epoch_us(read_at) - epoch_us(since)) AS share
    FROM months JOIN meter_spans USING (account_id, vehicle_number)
    WHERE part > 0
        AND rise BETWEEN 0 AND most_per_day * ceil((epoch_us(read_at) - epoch_us(since)) / 86400e6)
)
SELECT account_id, vehicle_number, month::DATE AS month_start, asset_type, miles, hours,
    coalesce(line_count, 0) AS line_count, coalesce(spent, 0)::DOUBLE AS total_amount
FROM months
JOIN current_vehicles USING (account_id, vehicle_number)
LEFT JOIN (
    SELECT account_id, vehicle_number, month,
        sum(share) FILTER (meter = 'miles') AS miles, sum(share) FILTER (meter = 'hours') AS hours
    FROM shares
    GROUP BY ALL
) USING (account_id, vehicle_number, month)
LEFT JOIN (
    SELECT account_id, vehicle_number, date_trunc('month', repair_date) AS month,
        count(*) AS line_count, sum(amount) AS spent
    FROM current_lines
    GROUP BY ALL
) USING (account_id, vehicle_number, month)
