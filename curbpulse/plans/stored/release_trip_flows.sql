WITH placed AS (
    SELECT date_trunc('hour', pickup_datetime) AS hour, pickup_date::TIMESTAMP AS day,
        here.district AS pickup_district, there.district AS dropoff_district,
        pickup_location_id, dropoff_location_id
    FROM typed_trips
    LEFT JOIN taxi_zones AS here ON here.location_id = pickup_location_id
    LEFT JOIN taxi_zones AS there ON there.location_id = dropoff_location_id
),
first_level AS (
    SELECT *,
        count(*) OVER (PARTITION BY hour, pickup_location_id, dropoff_location_id) >= 5 AS fine
    FROM placed
),
second_level AS (
    SELECT *,
        fine OR count(*) OVER (PARTITION BY fine, hour, pickup_district, dropoff_district) >= 5
            AS hourly
    FROM first_level
),
third_level AS (
    SELECT *,
        hourly OR count(*) OVER (PARTITION BY hourly, day, pickup_district, dropoff_district) >= 5
            AS released
    FROM second_level
)
SELECT
    CASE
        WHEN fine THEN 'location_hour'
        WHEN hourly THEN 'district_hour'
        WHEN released THEN 'district_day'
        ELSE 'withheld'
    END AS level,
    CASE WHEN hourly THEN hour WHEN released THEN day END AS period_start,
    if(released, pickup_district, NULL) AS pickup_district,
    if(released, dropoff_district, NULL) AS dropoff_district,
    if(fine, pickup_location_id, NULL) AS pickup_location_id,
    if(fine, dropoff_location_id, NULL) AS dropoff_location_id,
    count(*) AS trip_count
FROM third_level
GROUP BY ALL
