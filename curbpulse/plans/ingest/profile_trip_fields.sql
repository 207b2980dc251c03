WITH fields AS (
    SELECT feed, row_no, unnest([
        {name: 'pulocationid', raw: pulocationid, ok: valid_pulocationid IS NOT NULL},
        {name: 'pickup_datetime', raw: pickup_datetime, ok: valid_pickup_datetime IS NOT NULL},
        {name: 'dropoff_datetime', raw: dropoff_datetime, ok: valid_dropoff_datetime IS NOT NULL},
        {name: 'passenger_count', raw: passenger_count, ok: valid_passenger_count IS NOT NULL},
        {name: 'trip_distance', raw: trip_distance, ok: isfinite(valid_trip_distance) IS TRUE},
        {name: 'tip_amount', raw: tip_amount, ok: isfinite(valid_tip_amount) IS TRUE},
        {name: 'fare_amount', raw: fare_amount, ok: isfinite(valid_fare_amount) IS TRUE}
    ][1:if(feed = 'fhv', 3, 7)], recursive := true)
    FROM (VALUES ('fhv'), ('green')) AS feeds (feed)
    LEFT JOIN converted_rows USING (feed)
),
texts AS (
    SELECT feed,
        if(feed = 'green' AND name LIKE '%datetime', 'lpep_' || name, name) AS column_name,
        coalesce(raw, '') AS content, ok, count(row_no) AS n
    FROM fields
    GROUP BY ALL
)
SELECT feed, column_name,
    sum(if(content = '', n, 0))::BIGINT AS blank_count,
    sum(if(ok, n, 0))::BIGINT AS valid_count,
    sum(if(content <> '' AND NOT ok, n, 0))::BIGINT AS invalid_count,
    first(content ORDER BY n DESC, content) FILTER (content <> '' AND NOT ok) AS commonest_invalid
FROM texts
GROUP BY ALL
