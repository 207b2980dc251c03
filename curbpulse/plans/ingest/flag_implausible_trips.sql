SELECT feed, row_no,
    duration <= 0 AS not_after_pickup,
    duration > 6 * 3600 AS too_long,
    pickup_date NOT BETWEEN DATE '2024-02-12' AND DATE '2024-03-03' AS outside_period,
    location_id IS NULL AS unlisted_location,
    (fare_amount < 0) IS TRUE AS negative_fare
FROM typed_trips
LEFT JOIN taxi_zones ON location_id = pickup_location_id
WHERE not_after_pickup OR too_long OR outside_period OR unlisted_location OR negative_fare
