SELECT time_bucket(INTERVAL 20 MINUTE, arrived_at) AS window_start,
    window_start + INTERVAL 20 MINUTE AS window_end,
    district,
    count(*) AS pickup_count,
    count(DISTINCT pickup_location_id) AS location_count
FROM trip_messages
LEFT JOIN taxi_zones ON location_id = pickup_location_id
GROUP BY window_start, district
