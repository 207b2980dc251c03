WITH retained AS (
    SELECT feed, msg_offset
    FROM trip_records
    QUALIFY arrived_at >= max(arrived_at) OVER (PARTITION BY feed) - INTERVAL 8 HOUR
)
SELECT feed, pickup_location_id, start_offset, count(*) AS pickup_count
FROM trip_messages
JOIN (SELECT feed, min(msg_offset) AS start_offset FROM retained GROUP BY feed) USING (feed)
WHERE msg_offset >= start_offset
GROUP BY ALL
