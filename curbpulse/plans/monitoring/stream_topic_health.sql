SELECT feed, date_trunc('hour', arrived_at) AS window_start,
    count(*) AS row_count,
    count(*) - count(DISTINCT msg_offset) AS redelivered_count,
    count(*) FILTER (NOT is_message) AS dropped_count,
    count(*) FILTER (is_message AND pickup_location_id IS NULL) AS null_location_count,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    max(coalesce(strlen(payload), 0)) AS max_payload_bytes
FROM trip_records
GROUP BY ALL
