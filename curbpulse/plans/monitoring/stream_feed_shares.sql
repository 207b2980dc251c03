SELECT date_trunc('hour', arrived_at) AS window_start, pickup_location_id,
    count(*) FILTER (feed = 'fhv') AS fhv_count,
    count(*) FILTER (feed = 'green') AS green_count,
    green_count / count(*) AS green_share
FROM trip_messages
GROUP BY window_start, pickup_location_id
