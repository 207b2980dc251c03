SELECT msg_offset, sent_start AS window_start, sent_end AS window_end,
    pickup_location_id, sent_count AS pickup_count,
    floor((epoch_us(arrived_at) - epoch_us(sent_end)) / 1000)::BIGINT AS delay_ms
FROM sent_counts
