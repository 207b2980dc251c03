WITH weeks AS (
    SELECT date_trunc('week', pickup_date)::DATE AS week_start, pickup_location_id,
        count(*) AS pickup_count,
        rank() OVER (PARTITION BY week_start ORDER BY pickup_count DESC)::INTEGER AS week_rank
    FROM typed_trips
    GROUP BY week_start, pickup_location_id
)
SELECT this.*,
    coalesce(earlier.pickup_count, 0) AS previous_count,
    earlier.week_rank - this.week_rank AS rank_change
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.pickup_location_id = this.pickup_location_id
    AND earlier.week_start = this.week_start - 7
