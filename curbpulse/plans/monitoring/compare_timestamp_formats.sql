SELECT feed, arrived_at::DATE AS arrival_date,
    count(*) AS messages,
    count(pickup_datetime) AS iso_count,
    count(TRY_CAST(regexp_extract(
        json_pickup_datetime,
        '^"([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,3})?)"$', 1
    ) AS TIMESTAMP)) AS sql_count,
    count(*) FILTER (coalesce(json_pickup_datetime, 'null') = 'null') AS absent_count,
    messages - iso_count - sql_count - absent_count AS invalid_count
FROM trip_messages
GROUP BY feed, arrival_date
