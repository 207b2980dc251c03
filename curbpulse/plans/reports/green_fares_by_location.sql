SELECT pickup_location_id,
    count(*) AS trip_count,
    sum(fare_amount) AS fare_total,
    median(fare_amount / trip_distance) AS median_fare_per_mile,
    sum(tip_amount) FILTER (payment_type = '1')
        / sum(fare_amount) FILTER (payment_type = '1') AS card_tip_rate
FROM typed_trips
WHERE feed = 'green' AND fare_amount > 0 AND trip_distance > 0
GROUP BY ALL
