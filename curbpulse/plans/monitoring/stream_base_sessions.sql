WITH marked AS (
    SELECT base_code, arrived_at,
        arrived_at > INTERVAL 30 MINUTE
            + lag(arrived_at) OVER (PARTITION BY base_code ORDER BY arrived_at) AS after_pause
    FROM trip_messages
    WHERE feed = 'fhv' AND base_code IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY base_code ORDER BY arrived_at) AS session
    FROM marked
)
SELECT base_code, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    count(*) AS trip_count
FROM numbered
GROUP BY base_code, session
