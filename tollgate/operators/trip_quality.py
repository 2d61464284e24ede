"""Data-quality reports over raw trip records."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_quality_report(trips: DataFrame, month: str = "2020-01") -> DataFrame:
    """One row per problem: how many records show it, out of how many.

    Problems: negative fare, no passengers, no distance, a missing time, dropoff not
    after pickup, pickup outside the given month, a trip id delivered more than once
    (counted as the extra copies), and records failing the cleaning filter. Null
    values count as failing the check they feed. One scan and one small aggregate.
    """
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    pickup_type = trips.schema[PICKUP].dataType
    in_month = (F.col(PICKUP) >= F.lit(f"{start} 00:00:00").cast(pickup_type)) & \
               (F.col(PICKUP) < F.lit(f"{end} 00:00:00").cast(pickup_type))
    checks = {
        "negative_or_missing_fare": ~F.coalesce(F.col("fare_amount") >= 0, F.lit(False)),
        "no_passengers": ~F.coalesce(F.col("passenger_count") > 0, F.lit(False)),
        "no_distance": ~F.coalesce(F.col("trip_distance") > 0, F.lit(False)),
        "missing_time": F.col(PICKUP).isNull() | F.col(DROPOFF).isNull(),
        "dropoff_not_after_pickup": F.coalesce(F.col(DROPOFF) <= F.col(PICKUP), F.lit(False)),
        "pickup_outside_month": ~F.coalesce(in_month, F.lit(False)),
    }
    cleaned_fail = (checks["negative_or_missing_fare"] | checks["no_passengers"] | checks["no_distance"]
                    | checks["missing_time"])
    per_record = trips.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        F.count_if(cleaned_fail).alias("fails_cleaning"),
        (F.count(F.lit(1)) - F.count_distinct("trip_id")).alias("repeated_copies"))
    names = [*checks, "repeated_copies", "fails_cleaning"]
    stacked = per_record.select("records", F.explode(F.array(*[
        F.struct(F.lit(n).alias("problem"), F.col(n).alias("affected")) for n in names])).alias("p"))
    return stacked.select("p.problem", "p.affected", F.col("records"))


def dedupe_trip_records(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keep one record per trip id: the largest record by all its values, so the
    choice is the same on every run. Copies are combined map-side before the shuffle,
    so a trip delivered many times costs one row per task."""
    others = [c for c in trips.columns if c != key]
    record = F.struct(*[F.col(c) for c in others])
    return trips.groupBy(key).agg(F.max(record).alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in others])


CHARGES = ("fare_amount", "extra", "mta_tax", "improvement_surcharge", "tip_amount", "tolls_amount", "congestion_surcharge")


def reconcile_trip_charges(trips: DataFrame, surcharges: DataFrame) -> DataFrame:
    """The trip records whose total is not the sum of their charges.

    ``surcharges`` has the ``congestion_surcharge`` of each ``trip_id``. Returns ``trip_id``, ``total_amount``, the sum of the
    ``charges``, the ``difference`` (both to the cent) and the ``problem``: ``incomplete`` if an amount is null or the trip has no
    surcharge row, ``mismatch`` if total and sum differ by more than half a cent. Repeated records are checked singly.
    """
    charges = reduce(lambda total, name: total + F.col(name), CHARGES[1:], F.col(CHARGES[0]))
    summed = trips.join(surcharges.select("trip_id", "congestion_surcharge"), "trip_id", "left").select(
        "trip_id", "total_amount", charges.alias("charges"), (F.col("total_amount") - charges).alias("difference"))
    problem = F.when(F.col("difference").isNull(), "incomplete").when(F.abs("difference") > 0.005, "mismatch")
    return summed.select("trip_id", "total_amount", F.round("charges", 2).alias("charges"),
                         F.round("difference", 2).alias("difference"), problem.alias("problem")).where("problem IS NOT NULL")
