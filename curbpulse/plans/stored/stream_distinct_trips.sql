-- Any copy's offset is right. Of the copies in one micro-batch, the job keeps the smallest.
SELECT feed, payload, pickup_location_id, pickup_datetime, min(msg_offset) AS msg_offset
FROM trip_messages
GROUP BY ALL
