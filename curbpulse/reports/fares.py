"""Fare and tip reports for street-hail taxi pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.ordered import GROUP_SIZE, get_values_at_positions
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

CARD_PAYMENT = "1"

_BLOCKS_PER_DOUBLING = 64


def summarize_fares_by_location(trips: DataFrame) -> DataFrame:
    """Compute total fares, exact median fare per mile and card tip rate per pickup location.

    Expects typed green trips with ``payment_type``. Only trips with a positive fare and distance
    are included, which excludes refunds.
    """
    fare = F.col("fare_amount")
    distance = F.col("trip_distance")
    fare_per_mile = F.col("fare_per_mile")
    is_card_payment = F.col("payment_type") == CARD_PAYMENT
    totals_by_rate = stored(
        trips.filter((fare > 0) & (distance > 0))
        .groupBy(LOCATION, (fare / distance).alias("fare_per_mile"))
        .agg(
            F.count("*").alias("count"),
            F.sum(fare).alias("fares"),
            F.sum(F.when(is_card_payment, fare)).alias("card_fares"),
            F.sum(F.when(is_card_payment, F.col("tip_amount"))).alias("card_tips"),
        )
    )
    block = F.rint(F.log2(1 + fare_per_mile) * _BLOCKS_PER_DOUBLING)
    median_positions = {
        "lower": F.shiftright(F.col(GROUP_SIZE) + 1, 1),
        "upper": F.shiftright(F.col(GROUP_SIZE) + 2, 1),
    }
    totals = totals_by_rate.groupBy(LOCATION).agg(
        F.sum("fares").alias("fare_total"),
        (F.sum("card_tips") / F.sum("card_fares")).alias("card_tip_rate"),
    )
    medians = get_values_at_positions(
        totals_by_rate, [LOCATION], "fare_per_mile", block, median_positions
    )
    return totals.join(medians, LOCATION).select(
        LOCATION,
        F.col(GROUP_SIZE).alias("trip_count"),
        "fare_total",
        (F.col("lower") / 2 + F.col("upper") / 2).alias("median_fare_per_mile"),
        "card_tip_rate",
    )
