WITH in_files AS (
    SELECT feed, pickup_location_id, pickup_datetime, dropoff_datetime, count(*) AS n
    FROM typed_trips
    GROUP BY ALL
),
in_topics AS (
    SELECT feed, pickup_location_id, pickup_datetime, dropoff_datetime,
        count(DISTINCT msg_offset) AS n
    FROM trip_messages
    WHERE pickup_location_id IS NOT NULL
        AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY ALL
),
alike AS (
    SELECT feed, pickup_datetime, coalesce(in_files.n, 0) AS f, coalesce(in_topics.n, 0) AS t
    FROM in_files
    FULL JOIN in_topics USING (feed, pickup_location_id, pickup_datetime, dropoff_datetime)
)
SELECT feed, pickup_datetime::DATE AS pickup_date,
    sum(f)::BIGINT AS file_count,
    sum(t)::BIGINT AS topic_count,
    sum(least(f, t))::BIGINT AS matched_count,
    sum(greatest(f - t, 0))::BIGINT AS missing_count,
    sum(greatest(t - f, 0))::BIGINT AS surplus_count
FROM alike
GROUP BY ALL
