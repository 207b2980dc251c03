SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    pickup_location_id,
    count(*) AS pickup_count
FROM (SELECT *, unnest(range(0, 60, 10)) AS earlier FROM trip_messages)
GROUP BY window_start, pickup_location_id
