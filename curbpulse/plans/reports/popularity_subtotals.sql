WITH labelled AS (
    SELECT district, pickup_location_id, unnest([pickup_date, NULL]) AS pickup_date
    FROM typed_trips
    LEFT JOIN taxi_zones ON location_id = pickup_location_id
)
SELECT 'location' AS level, district, pickup_location_id, pickup_date, count(*) AS pickup_count
FROM labelled GROUP BY ALL
UNION ALL
SELECT 'district', district, NULL, pickup_date, count(*) FROM labelled GROUP BY ALL
UNION ALL
SELECT 'city', NULL, NULL, pickup_date, count(*) FROM labelled GROUP BY ALL
