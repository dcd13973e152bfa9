-- uses: dated_versions
SELECT account_id, vehicle_number, version_date AS valid_from,
    lead(version_date) OVER periods AS valid_to, status_code, lessee_code,
    lower(email) AS driver_email,
    coalesce(lead(place) OVER periods, versions + 1) - place AS version_count
FROM (
    SELECT *, row_number() OVER history AS place,
        count(*) OVER (PARTITION BY account_id, vehicle_number) AS versions
    FROM dated_versions
    WINDOW history AS (PARTITION BY account_id, vehicle_number ORDER BY version_date)
    QUALIFY place = 1
        OR status_code IS DISTINCT FROM lag(status_code) OVER history
        OR lessee_code IS DISTINCT FROM lag(lessee_code) OVER history
        OR lower(email) IS DISTINCT FROM lag(lower(email)) OVER history
)
WINDOW periods AS (PARTITION BY account_id, vehicle_number ORDER BY version_date)
