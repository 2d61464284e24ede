"""Column expressions over taxi-trip records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts summed into Revenue. The total is counted on top of its own parts on
# purpose, so Revenue is roughly twice the total amount.
REVENUE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Payment type codes and their descriptions; any other code, or null, is "Other".
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
OTHER_PAYMENT = "Other"

# Distance bands as (inclusive upper bound in miles, label); longer or null is "10+ miles".
DISTANCE_BANDS = ((1, "0-1 miles"), (3, "1-3 miles"), (5, "3-5 miles"), (10, "5-10 miles"))
LONGEST_BAND = "10+ miles"


def revenue(parts: Sequence[str] = REVENUE_PARTS) -> Column:
    """Sum of the given money columns; null when any part is null."""
    total = F.col(parts[0])
    for name in parts[1:]:
        total = total + F.col(name)
    return total


def valid_trip(check_timestamps: bool = True) -> Column:
    """Cleaning predicate: fare >= 0, passengers > 0, distance > 0 (null fails).

    With ``check_timestamps`` both pickup and dropoff times must be present as well.
    Written on bare columns so Spark pushes it into the Parquet scan.
    """
    cond = (F.col("fare_amount") >= 0) & (F.col("passenger_count") > 0) & (F.col("trip_distance") > 0)
    if check_timestamps:
        cond = cond & F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    return cond


def payment_description(code: Column | str = "payment_type", labels: dict[int, str] | None = None) -> Column:
    """Label a payment type code; unknown codes and null give "Other"."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in (labels or PAYMENT_LABELS).items():
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(OTHER_PAYMENT)


def distance_bucket(distance: Column | str = "trip_distance", bands=DISTANCE_BANDS, longest: str = LONGEST_BAND) -> Column:
    """Distance band with inclusive upper bounds; null distances fall in the last band."""
    distance = F.col(distance) if isinstance(distance, str) else distance
    expr = None
    for bound, label in bands:
        expr = F.when(distance <= bound, label) if expr is None else expr.when(distance <= bound, label)
    return expr.otherwise(longest)


def pickup_date_text(ts: str = "tpep_pickup_datetime") -> Column:
    """Pickup date as yyyy-MM-dd text (no time zone)."""
    return F.date_format(F.col(ts), "yyyy-MM-dd")


def pickup_hour(ts: str = "tpep_pickup_datetime") -> Column:
    """Pickup hour of day, 0-23."""
    return F.hour(F.col(ts))


def revenue_per_mile() -> Column:
    """Revenue divided by distance when the distance is positive, else 0 (null stays null)."""
    return F.when(F.col("Revenue").isNull(), F.lit(None).cast("double")).when(
        F.col("trip_distance") > 0, F.col("Revenue") / F.col("trip_distance")
    ).otherwise(F.lit(0.0))
