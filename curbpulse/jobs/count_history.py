"""Pickup count history, with older windows rolled up to hourly and then daily granularity."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.times import HOUR, start_of_hour, time_literal
from curbpulse.operators import windows
from curbpulse.operators.messages import LOCATION_SCHEMA, decode
from curbpulse.sinks.tables import PartitionedTable

COUNT_HISTORY_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, pickup_location_id INT,
    pickup_count BIGINT, window_date DATE"""


def open_history(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, COUNT_HISTORY_SCHEMA, ["window_date"])


def store_counts(
    history: PartitionedTable, records: DataFrame, window_duration: timedelta
) -> None:
    """Count trips per arrival-time window and location, and overwrite their date partitions."""
    counts = windows.count_pickups(
        windows.with_window_time(decode(records, LOCATION_SCHEMA)), window_duration
    )
    history.recover()
    history.replace_partitions(
        counts.withColumn("window_date", F.col("window_start").cast("date"))
    )


def roll_up_history(
    history: PartitionedTable, daily_cutoff: date, hourly_cutoff: datetime
) -> None:
    """Roll up windows to days before ``daily_cutoff``, otherwise to hours before ``hourly_cutoff``.

    Windows never shrink, and only partitions with windows to roll up are rewritten. The rollup is
    therefore idempotent, and an interrupted run is completed by the next one.
    """
    if hourly_cutoff != hourly_cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"{hourly_cutoff} is no full hour")
    start = F.col("window_start")
    end = F.col("window_end")
    midnight = F.col("window_date").cast("timestamp_ntz")
    hour = start_of_hour(start)
    current_bounds = F.array(start, end)
    rollup_bounds = (
        F.when(
            F.col("window_date") < daily_cutoff,
            F.array(midnight, midnight + timedelta(days=1)),
        )
        .when(
            (start < time_literal(hourly_cutoff)) & (end - start < HOUR),
            F.array(hour, hour + HOUR),
        )
        .otherwise(current_bounds)
    )

    def roll_up_counts(counts: DataFrame) -> DataFrame:
        bounds = rollup_bounds[0].alias("window_start"), rollup_bounds[1].alias(
            "window_end"
        )
        grouped = counts.groupBy(*bounds, windows.LOCATION, "window_date")
        return grouped.agg(F.sum("pickup_count").alias("pickup_count"))

    history.recover()
    last_date = max(daily_cutoff, hourly_cutoff.date())
    pending = history.read().filter(
        (F.col("window_date") <= last_date) & (rollup_bounds != current_bounds)
    )
    history.revise(pending.select("window_date").distinct().collect(), roll_up_counts)
