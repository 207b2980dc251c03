WITH waits AS (
    SELECT arrival.feed, arrival.dropoff_location_id AS location_id,
        hour(arrival.dropoff_datetime)::INTEGER AS hour_of_day,
        date_diff('second', arrival.dropoff_datetime, next.pickup_datetime) AS wait
    FROM (FROM typed_trips WHERE duration > 0 AND dropoff_location_id IS NOT NULL) AS arrival
    ASOF LEFT JOIN typed_trips AS next
        ON arrival.feed = next.feed AND arrival.dropoff_location_id = next.pickup_location_id
        AND arrival.dropoff_datetime <= next.pickup_datetime
)
SELECT feed, location_id, hour_of_day, count(*) AS dropoff_count,
    count(*) - count(wait) AS unserved_count,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait_seconds
FROM waits
GROUP BY feed, location_id, hour_of_day
