SELECT date_trunc('minute', arrived_at) AS window_start,
    pickup_location_id, count(*) AS pickup_count
FROM trip_messages
WHERE feed = 'fhv'
GROUP BY ALL
