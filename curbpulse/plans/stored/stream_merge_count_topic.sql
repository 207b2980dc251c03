SELECT sent_start AS window_start, sent_end AS window_end, pickup_location_id,
    sum(sent_count)::BIGINT AS pickup_count,
    count(*) AS message_count,
    max(msg_offset) AS last_offset
FROM (SELECT DISTINCT ON (msg_offset) * FROM sent_counts)
WHERE sent_start IS NOT NULL AND sent_end IS NOT NULL AND sent_count IS NOT NULL
GROUP BY ALL
