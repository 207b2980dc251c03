WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS window_start,
        pickup_location_id, count(*) AS pickup_count
    FROM trip_messages
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    row_number() OVER (
        PARTITION BY window_start ORDER BY pickup_count DESC, pickup_location_id NULLS LAST
    )::INTEGER AS place,
    pickup_location_id, pickup_count,
    pickup_count / sum(pickup_count) OVER (PARTITION BY window_start) AS share
FROM counts
QUALIFY place <= 10
