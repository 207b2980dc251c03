"""Estimate each meter vendor's tariff with least squares regression.

With two regressors the normal equations have a closed-form solution, so a single aggregation of
central moments fits all vendors at once, regardless of skew across vendors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.csv_values import number, or_empty
from curbpulse.functions.once import computed_once
from curbpulse.models.duration import has_valid_duration
from curbpulse.operators.trips import duration_seconds
from curbpulse.storage import stored

STANDARD_RATE = "1"
# Charges included in the total amount in addition to the fare and tip.
CHARGES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Below this fraction of independent variance, miles and minutes are collinear up to float error.
_COLLINEARITY_TOLERANCE = 1e-12
_HALF_A_CENT = 0.005


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Regress fare on miles and minutes per vendor; return the intercept, rates and ``rmse``.

    Expects typed green trips with ``vendorid`` and ``ratecodeid``, and uses only paid standard-rate
    trips. The estimates are null if a vendor has too few trips or the solution is not unique.
    """
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    minutes = duration_seconds() / 60
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_fare_miles = F.covar_pop(fare, miles)
    cov_fare_minutes = F.covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    can_fit = (F.count("*") >= min_trips) & (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    )
    divisor = F.when(can_fit, determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_variance = (
        F.var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    by_vendor = _with_vendor(trips).filter("is_metered").groupBy("vendor_id")
    return by_vendor.agg(
        F.count("*").alias("trip_count"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(residual_variance < 0, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )


def audit_fares(trips: DataFrame, max_fare_ratio: float = 2.0) -> DataFrame:
    """Return trips with a fare above ``max_fare_ratio`` times the tariff, or a mismatched total.

    Expects the same input as ``fit_tariffs``, plus ``total_amount`` and ``CHARGES`` as strings. Only
    trips used to fit their vendor's tariff have a ``tariff_fare``. Invalid charges count as 0.
    """
    tariff_fare = F.expr(
        "base_fare + per_mile * trip_distance + per_minute * seconds / 60"
    )
    amount_exprs = [
        "fare_amount",
        "tip_amount",
        *(f"zeroifnull({number(c)})" for c in CHARGES),
    ]
    discrepancy_sql = f"{number('total_amount')} - ({' + '.join(amount_exprs)})"
    return (
        _with_vendor(trips)
        .withColumn("seconds", duration_seconds())
        .selectExpr("*", computed_once({"unexplained_amount": discrepancy_sql}))
        .join(stored(fit_tariffs(trips)), "vendor_id", "left")
        .select(
            "row_no",
            "vendor_id",
            "fare_amount",
            F.when(F.col("is_metered"), tariff_fare).alias("tariff_fare"),
            "unexplained_amount",
        )
        .selectExpr(
            "*",
            f"(fare_amount > {max_fare_ratio} * tariff_fare) IS TRUE AS is_inflated",
            f"(abs(unexplained_amount) < {_HALF_A_CENT}) IS NOT TRUE AS total_is_off",
        )
        .filter("is_inflated OR total_is_off")
    )


def _with_vendor(trips: DataFrame) -> DataFrame:
    """Add ``vendor_id`` and an ``is_metered`` flag for paid standard-rate trips."""
    is_paid = F.expr(
        f"ratecodeid = '{STANDARD_RATE}' AND fare_amount > 0 AND trip_distance > 0"
    )
    vendor = F.expr(or_empty("vendorid"))
    return trips.withColumns(
        {"vendor_id": vendor, "is_metered": is_paid & has_valid_duration()}
    )
