SELECT pickup_location_id, feed, msg_offset, arrived_at, pickup_datetime
FROM trip_messages
WHERE pickup_location_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pickup_location_id ORDER BY arrived_at DESC, feed = 'green' DESC, msg_offset DESC
)
