SELECT feed, row_no, pickup_date, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, base_code,
    passenger_count, trip_distance, fare_amount, tip_amount
FROM typed_trips
