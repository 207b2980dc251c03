WITH firsts AS (
    SELECT feed, min(row_no) AS row_no, count(*) AS copies
    FROM (
        SELECT feed, row_no,
            list_transform(
                list_value(*COLUMNS(* EXCLUDE (row_no))), lambda field: coalesce(field, '')
            ) AS content
        FROM raw_rows
    )
    GROUP BY feed, content
),
cells AS (
    SELECT feed, valid_dispatching_base_num AS code, valid_pulocationid AS pickup_location_id,
        sum(copies) AS reported,
        count(valid_pulocationid) AS with_location,
        count(*) - count(valid_pulocationid) AS without_location
    FROM checked_rows
    JOIN firsts USING (feed, row_no)
    WHERE outcome <> 'rejected'
    GROUP BY ALL
),
with_base AS (
    SELECT *, sum(with_location) OVER base AS located, sum(without_location) OVER base AS unlocated
    FROM cells
    WINDOW base AS (PARTITION BY feed, code)
),
with_feed AS (
    SELECT *,
        sum(if(located = 0, without_location, 0)) OVER whole
            / sum(with_location) OVER whole AS strays
    FROM with_base
    WINDOW whole AS (PARTITION BY feed)
)
SELECT pickup_location_id,
    sum(reported)::BIGINT AS reported_count,
    sum(reported - with_location)::BIGINT AS repeated_count,
    sum(with_location * (unlocated / located + strays)) AS unlocated_estimate,
    sum(with_location) + unlocated_estimate AS corrected_count
FROM with_feed
WHERE pickup_location_id IS NOT NULL
GROUP BY pickup_location_id
