SELECT time_bucket(length, arrived_at) AS window_start, window_start + length AS window_end,
    pickup_location_id, count(*) AS pickup_count
FROM (
    SELECT *,
        CASE
            WHEN arrived_at < '2024-03-01' THEN INTERVAL 1 DAY
            WHEN arrived_at < '2024-03-03 16:00:00' THEN INTERVAL 1 HOUR
            ELSE INTERVAL 10 MINUTE
        END AS length
    FROM trip_messages
)
GROUP BY window_start, length, pickup_location_id
