SELECT feed, batch_no, pickup_location_id, count(*) AS message_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *,
        (row_number() OVER (PARTITION BY feed ORDER BY row_no) - 1)
            // ((count(*) OVER (PARTITION BY feed) + 4) // 5) AS batch_no
    FROM typed_trips
)
GROUP BY ALL
