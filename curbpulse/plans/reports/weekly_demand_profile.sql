WITH slots AS (
    SELECT pickup_location_id,
        isodow(pickup_datetime)::INTEGER AS weekday,
        hour(pickup_datetime)::INTEGER AS hour_of_day,
        count(*) AS pickup_count
    FROM typed_trips
    GROUP BY ALL
)
SELECT *,
    pickup_count / sum(pickup_count) OVER (PARTITION BY pickup_location_id) AS share,
    share * sum(pickup_count) OVER ()
        / sum(pickup_count) OVER (PARTITION BY weekday, hour_of_day) AS lift
FROM slots
