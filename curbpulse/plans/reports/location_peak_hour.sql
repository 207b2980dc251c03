WITH spans AS (
    SELECT pickup_location_id, pickup_datetime,
        count(*) OVER (
            PARTITION BY pickup_location_id ORDER BY pickup_datetime
            RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
        ) AS n
    FROM typed_trips
)
SELECT pickup_location_id,
    first(pickup_datetime ORDER BY n DESC, pickup_datetime) AS peak_start,
    max(n) AS peak_count,
    count(*) AS pickup_count
FROM spans
GROUP BY ALL
