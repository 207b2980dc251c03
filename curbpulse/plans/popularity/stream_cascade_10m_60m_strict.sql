SELECT pickup_location_id,
    count(*) AS pickup_count,
    date_trunc('hour', arrived_at + INTERVAL 10 MINUTE) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end
FROM trip_records
WHERE fault IS NULL
GROUP BY window_start, pickup_location_id
