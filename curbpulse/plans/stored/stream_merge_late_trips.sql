SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_location_id,
    count(*) AS pickup_count,
    count(*) FILTER (arrived_at > pickup_datetime + INTERVAL 2 HOUR) AS late_count,
    max(arrived_at) AS last_arrived_at
FROM trip_messages
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
