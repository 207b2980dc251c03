SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_location_id,
    count(*) AS pickup_count, 'topic' AS source
FROM trip_messages
WHERE pickup_datetime::DATE NOT BETWEEN DATE '2024-02-24' AND DATE '2024-02-28'
GROUP BY ALL
UNION ALL
SELECT date_trunc('hour', pickup_datetime), pickup_location_id, count(*), 'file'
FROM typed_trips
WHERE pickup_date BETWEEN DATE '2024-02-24' AND DATE '2024-02-28'
GROUP BY ALL
