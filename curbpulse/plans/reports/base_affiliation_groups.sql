WITH RECURSIVE links AS (
    SELECT base_code AS here, affiliate_code AS there FROM typed_trips
    UNION
    SELECT affiliate_code, base_code FROM typed_trips
),
reachable AS (
    SELECT here AS base_code, here AS reached FROM links WHERE here IS NOT NULL
    UNION
    SELECT base_code, there FROM reachable JOIN links ON here = reached WHERE there IS NOT NULL
)
SELECT base_code,
    min(reached) AS group_code,
    count(*) AS group_size,
    coalesce(sum(n), 0)::BIGINT AS group_trip_count
FROM reachable
LEFT JOIN (SELECT base_code AS reached, count(*) AS n FROM typed_trips GROUP BY ALL) USING (reached)
GROUP BY base_code
