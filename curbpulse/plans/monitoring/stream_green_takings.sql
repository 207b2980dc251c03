SELECT date_trunc('hour', arrived_at) AS window_start, pickup_location_id,
    count(*) AS pickup_count,
    sum(passenger_count)::BIGINT AS passengers,
    sum(trip_distance) AS miles,
    sum(fare_amount) AS fares,
    sum(tip_amount) AS tips
FROM trip_messages
WHERE feed = 'green'
GROUP BY ALL
