WITH faulty AS (
    SELECT feed, row_no,
        list_filter([
            CASE WHEN valid_pickup_datetime IS NULL THEN ['pickup_datetime', pickup_datetime] END,
            CASE WHEN valid_dropoff_datetime IS NULL
                THEN ['dropoff_datetime', dropoff_datetime] END,
            CASE WHEN valid_pulocationid IS NULL THEN ['pickup_location_id', pulocationid] END,
            CASE WHEN feed = 'green' AND valid_passenger_count IS NULL
                THEN ['passenger_count', passenger_count] END,
            CASE WHEN feed = 'green' AND isfinite(valid_trip_distance) IS NOT TRUE
                THEN ['trip_distance', trip_distance] END,
            CASE WHEN feed = 'green' AND isfinite(valid_tip_amount) IS NOT TRUE
                THEN ['tip_amount', tip_amount] END,
            CASE WHEN feed = 'green' AND isfinite(valid_fare_amount) IS NOT TRUE
                THEN ['fare_amount', fare_amount] END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM checked_rows
    WHERE outcome = 'rejected'
)
SELECT feed, row_no,
    faults[1][1] AS bad_field,
    coalesce(faults[1][2], '') AS raw_value,
    len(faults)::INTEGER AS bad_field_count
FROM faulty
