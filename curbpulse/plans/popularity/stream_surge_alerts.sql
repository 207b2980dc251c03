WITH counts AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, arrived_at) AS window_start,
        pickup_location_id, count(*) AS pickup_count
    FROM trip_messages
    WHERE pickup_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    pickup_location_id, pickup_count,
    (sum(pickup_count) OVER recent - pickup_count)::BIGINT AS previous_count
FROM counts
WINDOW recent AS (
    PARTITION BY pickup_location_id ORDER BY window_start RANGE INTERVAL 2 HOUR PRECEDING
)
QUALIFY pickup_count >= 3 AND 4 * pickup_count >= 3 * previous_count
