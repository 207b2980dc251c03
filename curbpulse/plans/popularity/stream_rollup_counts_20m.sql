SELECT pickup_location_id,
    sum(sent_count)::BIGINT AS pickup_count,
    time_bucket(INTERVAL 20 MINUTE, arrived_at) AS window_start,
    window_start + INTERVAL 20 MINUTE AS window_end
FROM sent_counts
GROUP BY window_start, pickup_location_id
