WITH counts AS (
    SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS counted, count(*) AS n
    FROM typed_trips
    GROUP BY ALL
),
grid AS (
    SELECT pickup_location_id,
        unnest(range(TIMESTAMP '2024-02-12', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT pickup_location_id FROM counts)
),
shifted AS (
    SELECT pickup_location_id, counted + to_hours(age) AS hour_start, age, n
    FROM (SELECT *, unnest(range(24) || [168]) AS age FROM counts)
)
SELECT pickup_location_id, hour_start,
    sum(if(age = 0, n, 0))::BIGINT AS pickup_count,
    sum(if(age < 24, n, 0))::BIGINT AS trailing_day_count,
    sum(if(age = 168, n, 0))::BIGINT AS week_before_count
FROM grid
LEFT JOIN shifted USING (pickup_location_id, hour_start)
GROUP BY ALL
