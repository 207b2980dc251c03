SELECT date_trunc('hour', arrived_at + to_minutes(shift)) AS window_start,
    pickup_location_id,
    count(*) FILTER (shift = 10) AS emission_count,
    count(*) FILTER (shift = 0) AS calendar_count,
    emission_count - calendar_count AS difference
FROM (SELECT *, unnest([0, 10]) AS shift FROM trip_messages)
GROUP BY window_start, pickup_location_id
