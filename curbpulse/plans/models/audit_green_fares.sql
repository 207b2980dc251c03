WITH receipts AS (
    SELECT row_no, coalesce(vendorid, '') AS vendor_id,
        valid_fare_amount AS fare, valid_trip_distance AS miles,
        date_diff('second', valid_pickup_datetime, valid_dropoff_datetime) / 60 AS minutes,
        ratecodeid = '1' AND least(fare, miles, minutes) > 0 AND minutes <= 180 AS is_metered,
        list_transform(
            [total_amount, extra, mta_tax, tolls_amount, ehail_fee, improvement_surcharge,
                congestion_surcharge],
            lambda text: TRY_CAST(regexp_extract(text, '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE)
        ) AS amounts,
        amounts[1] - list_sum([fare, valid_tip_amount] || amounts[2:]) AS unexplained_amount
    FROM checked_rows
    WHERE feed = 'green' AND outcome = 'accepted'
),
-- Least squares in two steps: on the miles, then on what the miles leave of the minutes.
by_miles AS (
    SELECT row_no, vendor_id, fare,
        regr_intercept(fare, miles) OVER vendor
            + regr_slope(fare, miles) OVER vendor * miles AS mileage_fare,
        minutes - regr_intercept(minutes, miles) OVER vendor
            - regr_slope(minutes, miles) OVER vendor * miles AS delay
    FROM receipts
    WHERE is_metered
    WINDOW vendor AS (PARTITION BY vendor_id)
    QUALIFY count(*) OVER vendor >= 30 AND abs(corr(miles, minutes) OVER vendor) < 1 - 1e-12
),
fitted AS (
    SELECT row_no,
        mileage_fare + regr_slope(fare, delay) OVER (PARTITION BY vendor_id) * delay AS tariff_fare
    FROM by_miles
)
SELECT row_no, vendor_id, fare AS fare_amount, tariff_fare, unexplained_amount,
    coalesce(fare > 2 * tariff_fare, false) AS is_inflated,
    coalesce(abs(unexplained_amount) >= 0.005, true) AS total_is_off
FROM receipts
LEFT JOIN fitted USING (row_no)
WHERE is_inflated OR total_is_off
