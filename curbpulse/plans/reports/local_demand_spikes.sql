WITH hours AS (
    SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start,
        hour(pickup_datetime) + if(isodow(pickup_datetime) > 5, 24, 0) AS kind,
        count(*) AS pickup_count
    FROM typed_trips
    GROUP BY ALL
),
compared AS (
    SELECT pickup_location_id, hour_start, pickup_count,
        sum(pickup_count) OVER (PARTITION BY pickup_location_id, kind)
            * sum(pickup_count) OVER (PARTITION BY hour_start)
            / sum(pickup_count) OVER (PARTITION BY kind) AS expected_count
    FROM hours
)
SELECT *,
    sqrt(2 * abs(pickup_count * (ln(pickup_count / expected_count) - 1) + expected_count)) AS score
FROM compared
WHERE pickup_count > expected_count AND score >= 4
