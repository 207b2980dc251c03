WITH placed AS (
    SELECT pickup_location_id,
        time_bucket(INTERVAL 3 MINUTE, arrived_at) AS short_start,
        time_bucket(INTERVAL 20 MINUTE, short_start + INTERVAL 3 MINUTE) AS long_start
    FROM trip_messages
)
SELECT 'popular' AS stage,
    short_start AS window_start, short_start + INTERVAL 3 MINUTE AS window_end,
    pickup_location_id, count(*) AS pickup_count
FROM placed GROUP BY ALL
UNION ALL
SELECT 'top', long_start, long_start + INTERVAL 20 MINUTE, pickup_location_id, count(*)
FROM placed GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, pickup_location_id, count(*)
FROM placed GROUP BY ALL
