SELECT feed, pickup_location_id, pickup_datetime, dropoff_datetime
FROM receipts
WHERE status = 'lost'
