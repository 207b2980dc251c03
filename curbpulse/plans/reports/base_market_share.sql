WITH shares AS (
    SELECT pickup_location_id, base_code, count(*) AS n,
        n / sum(n) OVER (PARTITION BY pickup_location_id) AS share
    FROM typed_trips
    WHERE base_code IS NOT NULL
    GROUP BY pickup_location_id, base_code
)
SELECT pickup_location_id,
    sum(n)::BIGINT AS trip_count,
    count(*) AS base_count,
    first(base_code ORDER BY n DESC, base_code) AS top_base,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
