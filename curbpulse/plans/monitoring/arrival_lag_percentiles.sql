WITH days AS (
    SELECT feed, arrived_at::DATE AS arrival_date, count(*) AS trip_count,
        list_sort(list(epoch_ms(arrived_at) - epoch_ms(pickup_datetime))) AS lags
    FROM trip_messages
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT feed, arrival_date, trip_count,
    lags[1] AS min_ms,
    lags[ceil(50 * trip_count / 100)::BIGINT] AS p50_ms,
    lags[ceil(95 * trip_count / 100)::BIGINT] AS p95_ms,
    lags[ceil(99 * trip_count / 100)::BIGINT] AS p99_ms,
    lags[trip_count] AS max_ms
FROM days
