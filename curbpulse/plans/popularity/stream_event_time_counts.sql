SELECT time_bucket(INTERVAL 10 MINUTE, pickup_datetime) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    pickup_location_id,
    count(*) AS pickup_count
FROM trip_messages
WHERE arrived_at BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 2 HOUR
GROUP BY window_start, pickup_location_id
