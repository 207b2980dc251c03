WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count
    FROM typed_trips
    WHERE dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_location_id,
    row_number() OVER (
        PARTITION BY pickup_location_id ORDER BY trip_count DESC, dropoff_location_id
    )::INTEGER AS place,
    dropoff_location_id, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_location_id) AS share
FROM routes
QUALIFY place <= 3
