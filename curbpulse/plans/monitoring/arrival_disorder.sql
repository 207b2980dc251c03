WITH delays AS (
    SELECT feed, max(arrived_at) OVER (PARTITION BY feed ORDER BY msg_offset) - arrived_at AS delay
    FROM (SELECT DISTINCT feed, msg_offset, arrived_at FROM trip_records)
)
SELECT feed, lateness_seconds,
    count(*) FILTER (delay > to_seconds(lateness_seconds)) AS late_count,
    count(*) AS record_count,
    late_count / record_count AS late_share
FROM (SELECT *, unnest([0, 60, 300, 900, 1800]) AS lateness_seconds FROM delays)
GROUP BY feed, lateness_seconds
