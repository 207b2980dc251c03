SELECT time_bucket(INTERVAL 3 MINUTE, arrived_at) AS window_start,
    window_start + INTERVAL 3 MINUTE AS window_end,
    pickup_location_id,
    count(*) AS pickup_count
FROM trip_messages
GROUP BY window_start, pickup_location_id
