WITH ends AS (
    SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start,
        unnest([-1, 1]) AS change
    FROM typed_trips
    WHERE dropoff_location_id IS NOT NULL AND duration > 0
)
SELECT location_id, hour_start,
    count(*) FILTER (change = -1) AS pickup_count,
    count(*) FILTER (change = 1) AS dropoff_count,
    sum(change)::BIGINT AS net_flow,
    sum(sum(change)) OVER (
        PARTITION BY location_id, hour_start::DATE ORDER BY hour_start
    )::BIGINT AS day_balance
FROM ends
GROUP BY location_id, hour_start
