SELECT pickup_location_id, sum(sent_count)::BIGINT AS total_pickup_count
FROM sent_counts
GROUP BY pickup_location_id
