WITH paced AS (
    SELECT pickup_location_id,
        TIMESTAMP '2024-04-01'
            + to_seconds(row_number() OVER (PARTITION BY feed ORDER BY row_no) - 1) AS arrived_at
    FROM typed_trips
)
SELECT pickup_location_id,
    count(*) AS pickup_count,
    time_bucket(
        INTERVAL 20 MINUTE, time_bucket(INTERVAL 3 MINUTE, arrived_at) + INTERVAL 3 MINUTE
    ) AS window_start,
    window_start + INTERVAL 20 MINUTE AS window_end
FROM paced
GROUP BY pickup_location_id, window_start
