WITH ends AS (
    SELECT feed, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM typed_trips
    WHERE duration > 0
),
swept AS (
    SELECT *, sum(change) OVER (PARTITION BY feed ORDER BY moment)::BIGINT AS under_way FROM ends
)
SELECT feed, date_trunc('hour', moment) AS hour_start,
    max(under_way) AS peak_count,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM swept
WHERE change = 1
GROUP BY ALL
