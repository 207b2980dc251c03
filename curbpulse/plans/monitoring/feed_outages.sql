WITH gaps AS (
    SELECT feed,
        lag(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at) AS silent_from,
        arrived_at AS resumed_at
    FROM trip_records
    QUALIFY resumed_at > silent_from + INTERVAL 20 MINUTE
)
SELECT feed, silent_from, resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
    count(*) AS burst_count
FROM gaps
JOIN trip_records USING (feed)
WHERE arrived_at >= resumed_at AND arrived_at < resumed_at + INTERVAL 3 MINUTE
GROUP BY ALL
