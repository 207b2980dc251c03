SELECT feed, msg_offset, arrived_at, pickup_location_id, pickup_datetime
FROM trip_messages
