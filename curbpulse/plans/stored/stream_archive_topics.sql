SELECT DISTINCT feed, msg_offset, arrived_at::DATE AS arrival_date, arrived_at, payload
FROM trip_records
