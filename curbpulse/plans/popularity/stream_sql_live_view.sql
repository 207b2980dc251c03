SELECT pickup_location_id, count(*) AS total_pickup_count,
    count(DISTINCT time_bucket(INTERVAL 10 MINUTE, arrived_at)) AS window_count,
    max(time_bucket(INTERVAL 10 MINUTE, arrived_at)) + INTERVAL 10 MINUTE AS last_window_end
FROM trip_records
WHERE fault IS NULL
GROUP BY pickup_location_id
