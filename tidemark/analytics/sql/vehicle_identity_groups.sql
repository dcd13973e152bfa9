WITH RECURSIVE versions AS (
    SELECT {'account_id': account_id, 'vehicle_number': vehicle_number} AS vehicle,
        [
            upper(regexp_replace(x, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
            FOR x IN [vin, license_plate, tag_state_province]
        ] AS cleaned
    FROM vehicles
    WHERE vehicle_number IS NOT NULL
),
marks AS (
    SELECT vehicle, cleaned[:1] AS mark FROM versions
        WHERE length(cleaned[1]) = 17 AND cleaned[1] <> repeat(left(cleaned[1], 1), 17)
    UNION SELECT vehicle, cleaned[2:] FROM versions WHERE cleaned[2] <> '' AND cleaned[3] <> ''
),
reached AS (
    SELECT vehicle, vehicle AS member FROM versions
    UNION
    SELECT reached.vehicle, other.vehicle
    FROM reached
    JOIN marks AS own ON own.vehicle = member
    JOIN marks AS other ON other.mark = own.mark
)
SELECT vehicle.account_id AS account_id, vehicle.vehicle_number AS vehicle_number,
    min(member).account_id AS group_account_id, min(member).vehicle_number AS group_vehicle_number,
    count(*) AS group_size
FROM reached
GROUP BY vehicle
