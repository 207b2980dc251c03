-- Named tables for the expected results, separated by empty lines. Each may use the earlier ones.
-- The CSV rows of both feeds under common names.
raw_rows AS (
    SELECT 'fhv' AS feed, * FROM fhv_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS feed,
        * RENAME (
            lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
        )
    FROM green_tripdata
)

-- Each converted field as "valid_<column>", null unless its text is valid.
converted_rows AS (
    SELECT *,
        TRY_CAST(regexp_extract(
            COLUMNS('^(pulocationid|dolocationid|passenger_count)$'), '^ *([+-]?[0-9]+) *$', 1
        ) AS INTEGER) AS "valid_\1",
        TRY_CAST(regexp_extract(
            COLUMNS('^(trip_distance|tip_amount|fare_amount)$'),
            '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE) AS "valid_\1",
        TRY_CAST(regexp_extract(
            COLUMNS('^(pickup_datetime|dropoff_datetime)$'),
            '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'
        ) AS TIMESTAMP) AS "valid_\1",
        nullif(upper(regexp_extract(
            COLUMNS('^(dispatching_base_num|affiliated_base_number)$'), '^ *([A-Za-z][0-9]+) *$', 1
        )), '') AS "valid_\1"
    FROM raw_rows
)

checked_rows AS (
    SELECT *,
        CASE
            WHEN coalesce(pulocationid, '') = '' THEN 'skipped'
            WHEN valid_pulocationid IS NULL THEN 'rejected'
            WHEN valid_pickup_datetime IS NULL OR valid_dropoff_datetime IS NULL THEN 'rejected'
            WHEN feed = 'fhv' THEN 'accepted'
            WHEN valid_passenger_count IS NOT NULL AND isfinite(valid_trip_distance)
                AND isfinite(valid_tip_amount) AND isfinite(valid_fare_amount) THEN 'accepted'
            ELSE 'rejected'
        END AS outcome
    FROM converted_rows
)

typed_trips AS (
    SELECT feed, row_no, vendorid, ratecodeid, payment_type,
        valid_pickup_datetime::DATE AS pickup_date,
        valid_pickup_datetime AS pickup_datetime,
        valid_dropoff_datetime AS dropoff_datetime,
        date_diff('second', valid_pickup_datetime, valid_dropoff_datetime) AS duration,
        valid_pulocationid AS pickup_location_id,
        valid_dolocationid AS dropoff_location_id,
        valid_dispatching_base_num AS base_code,
        valid_affiliated_base_number AS affiliate_code,
        valid_passenger_count AS passenger_count,
        valid_trip_distance AS trip_distance,
        valid_fare_amount AS fare_amount,
        valid_tip_amount AS tip_amount
    FROM checked_rows
    WHERE outcome = 'accepted'
)

-- The records of all three topics with their top-level keys and values, last first.
split_records AS (
    SELECT *,
        if(json_valid(payload), json_type(payload) = 'OBJECT', false) AS is_message,
        CASE WHEN is_message THEN list_reverse(json_keys(payload)) END AS names,
        CASE WHEN is_message THEN list_reverse(json_extract(payload, '$.*')) END AS members
    FROM (
        SELECT 'fhv' AS feed, * FROM fhv_messages
        UNION ALL SELECT 'green', * FROM green_messages
        UNION ALL SELECT 'counts', * FROM count_messages
    )
)

-- Each field's JSON text as "json_<key>".
keyed_records AS (
    SELECT * EXCLUDE (names, members),
        members[list_position(names, 'pickup_location_id')]::VARCHAR AS json_pickup_location_id,
        members[list_position(names, 'pickup_datetime')]::VARCHAR AS json_pickup_datetime,
        members[list_position(names, 'dropoff_datetime')]::VARCHAR AS json_dropoff_datetime,
        members[list_position(names, 'dispatch_num')]::VARCHAR AS json_dispatch_num,
        members[list_position(names, 'passenger_count')]::VARCHAR AS json_passenger_count,
        members[list_position(names, 'trip_distance')]::VARCHAR AS json_trip_distance,
        members[list_position(names, 'fare_amount')]::VARCHAR AS json_fare_amount,
        members[list_position(names, 'tip_amount')]::VARCHAR AS json_tip_amount,
        members[list_position(names, 'window_start')]::VARCHAR AS json_window_start,
        members[list_position(names, 'window_end')]::VARCHAR AS json_window_end,
        members[list_position(names, 'pickup_count')]::VARCHAR AS json_pickup_count
    FROM split_records
)

typed_records AS (
    SELECT *,
        TRY_CAST(regexp_extract(
            COLUMNS('^json_(pickup_location_id|passenger_count)$'), '^-?[0-9]+$'
        ) AS INTEGER) AS "\1",
        TRY_CAST(regexp_extract(json_pickup_count, '^-?[0-9]+$') AS BIGINT) AS sent_count,
        TRY_CAST(COLUMNS('^json_(trip_distance|fare_amount|tip_amount)$') AS DOUBLE) AS "\1",
        TRY_CAST(regexp_extract(
            COLUMNS('^json_(pickup_datetime|dropoff_datetime)$'),
            '^"([0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,3})?)"$', 1
        ) AS TIMESTAMP) AS "\1",
        TRY_CAST(regexp_extract(
            COLUMNS('^json_window_(start|end)$'),
            '^"([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,3})?)"$', 1
        ) AS TIMESTAMP) AS "sent_\1",
        nullif(upper(regexp_extract(
            json_dispatch_num, '^" *([A-Za-z][0-9]+) *"$', 1
        )), '') AS base_code
    FROM keyed_records
)

trip_records AS (
    SELECT *,
        CASE
            WHEN NOT is_message THEN 'not_object'
            WHEN json_pickup_location_id <> 'null' AND pickup_location_id IS NULL
                THEN 'bad_location'
            WHEN json_pickup_datetime <> 'null' AND pickup_datetime IS NULL THEN 'bad_time'
        END AS fault
    FROM typed_records
    WHERE feed <> 'counts'
)

trip_messages AS (
    SELECT * FROM trip_records WHERE is_message
)

sent_counts AS (
    SELECT * FROM typed_records WHERE feed = 'counts' AND is_message
)

distinct_messages AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY feed, pickup_location_id, pickup_datetime, dropoff_datetime ORDER BY msg_offset
    ) AS copy
    FROM (
        SELECT DISTINCT feed, pickup_location_id, pickup_datetime, dropoff_datetime,
            msg_offset, arrived_at
        FROM trip_messages
    )
)

-- The k-th of alike trips takes the k-th of their messages.
with_sound_message AS (
    SELECT trip.* EXCLUDE (copy), msg_offset AS sound_offset, msg_offset
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed, pickup_location_id, pickup_datetime, dropoff_datetime ORDER BY row_no
        ) AS copy
        FROM typed_trips
    ) AS trip
    LEFT JOIN distinct_messages
        USING (feed, pickup_location_id, pickup_datetime, dropoff_datetime, copy)
)

or_bad_location AS (
    SELECT trip.* EXCLUDE (copy) REPLACE (coalesce(trip.msg_offset, sent.msg_offset) AS msg_offset)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed, pickup_datetime, dropoff_datetime, msg_offset ORDER BY row_no
        ) AS copy
        FROM with_sound_message
    ) AS trip
    LEFT JOIN (FROM distinct_messages WHERE pickup_location_id IS NULL) AS sent
        USING (feed, pickup_datetime, dropoff_datetime, copy)
)

or_bad_pickup AS (
    SELECT trip.* EXCLUDE (copy) REPLACE (coalesce(trip.msg_offset, sent.msg_offset) AS msg_offset)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed, pickup_location_id, dropoff_datetime, msg_offset ORDER BY row_no
        ) AS copy
        FROM or_bad_location
    ) AS trip
    LEFT JOIN (FROM distinct_messages WHERE pickup_datetime IS NULL) AS sent
        USING (feed, pickup_location_id, dropoff_datetime, copy)
)

or_bad_dropoff AS (
    SELECT trip.* EXCLUDE (copy) REPLACE (coalesce(trip.msg_offset, sent.msg_offset) AS msg_offset)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed, pickup_location_id, pickup_datetime, msg_offset ORDER BY row_no
        ) AS copy
        FROM or_bad_pickup
    ) AS trip
    LEFT JOIN (FROM distinct_messages WHERE dropoff_datetime IS NULL) AS sent
        USING (feed, pickup_location_id, pickup_datetime, copy)
)

receipts AS (
    SELECT trip.*, arrived_at,
        CASE
            WHEN sound_offset IS NOT NULL THEN 'delivered'
            WHEN trip.msg_offset IS NOT NULL THEN 'damaged'
            WHEN trip.dropoff_datetime < '2024-02-26' THEN 'expired'
            WHEN trip.dropoff_datetime <= last_arrival THEN 'lost'
            ELSE 'pending'
        END AS status
    FROM or_bad_dropoff AS trip
    LEFT JOIN distinct_messages USING (feed, msg_offset)
    LEFT JOIN (SELECT feed, max(arrived_at) AS last_arrival FROM trip_records GROUP BY feed)
        USING (feed)
)
