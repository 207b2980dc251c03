SELECT time_bucket(INTERVAL 30 MINUTE, arrived_at) AS window_start,
    window_start + INTERVAL 30 MINUTE AS window_end,
    pickup_location_id,
    count(*) AS pickup_count
FROM trip_messages
GROUP BY window_start, pickup_location_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY window_start ORDER BY pickup_count DESC, pickup_location_id NULLS LAST
)
