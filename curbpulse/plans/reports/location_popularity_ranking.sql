WITH locations AS (
    SELECT coalesce(location_id, pickup_location_id) AS pickup_location_id, zone_name, district,
        count(*) FILTER (feed = 'fhv') AS fhv_count,
        count(*) FILTER (feed = 'green') AS green_count,
        count(feed) AS pickup_count
    FROM typed_trips
    FULL JOIN taxi_zones ON location_id = pickup_location_id
    GROUP BY ALL
)
SELECT *,
    pickup_count / nullif(sum(pickup_count) OVER (), 0) AS share,
    rank() OVER (ORDER BY pickup_count DESC)::INTEGER AS popularity_rank
FROM locations
