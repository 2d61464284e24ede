"""Taxi-trip cleaning, enrichment and reports.

All reports take a DataFrame of trips; most expect it cleaned (``clean_trips``) and
enriched with ``Revenue`` (``add_revenue``). Aggregations run as partial plus final
hash aggregates, so a hot pickup zone or vendor is combined map-side before any
shuffle. Top-k reports end in ``orderBy().limit()``, which Spark plans as a
per-partition top-k (``TakeOrderedAndProject``); ties break on the group keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.arithmetic import rounded_mean
from tollgate.functions.trips import (
    distance_bucket,
    payment_description,
    pickup_date_text,
    pickup_hour,
    revenue,
    revenue_per_mile,
    valid_trip,
)
from tollgate.tables import write_once

PICKUP = "tpep_pickup_datetime"


def clean_trips(trips: DataFrame, check_timestamps: bool = True) -> DataFrame:
    """Keep trips with fare >= 0, passengers > 0, distance > 0 and, optionally, both times."""
    return trips.where(valid_trip(check_timestamps))


def add_revenue(trips: DataFrame) -> DataFrame:
    """Append ``Revenue``: the fare parts plus the total amount, null if any is null."""
    return trips.withColumn("Revenue", revenue())


def prepare_trips(trips: DataFrame, check_timestamps: bool = True) -> DataFrame:
    """Cleaned trips with ``Revenue`` added."""
    return add_revenue(clean_trips(trips, check_timestamps))


def _ts_literal(df: DataFrame, column: str, text: str) -> Column:
    """A timestamp literal of the column's own type, so the comparison reaches the scan."""
    return F.lit(text).cast(df.schema[column].dataType)


def passengers_by_area(trips: DataFrame) -> DataFrame:
    """Total passengers per pickup zone, largest first."""
    return (trips.groupBy("PULocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("total_passengers"))
            .orderBy(F.desc("total_passengers"), F.asc_nulls_last("PULocationID")))


def fare_by_vendor(trips: DataFrame) -> DataFrame:
    """Mean fare, mean total amount and trip count per vendor, by vendor id."""
    return (trips.groupBy("VendorID")
            .agg(F.avg("fare_amount").alias("avg_fare"),
                 F.avg("total_amount").alias("avg_total_earning"),
                 F.count(F.lit(1)).alias("trip_count"))
            .orderBy("VendorID"))


def running_payment_count(trips: DataFrame, count_type: str = "int") -> DataFrame:
    """Number trips 1..n by pickup time (then trip_id) within each payment type.

    The number is an ``int`` like Spark's ``row_number``; pass ``count_type="bigint"``
    when one payment type can hold more than 2,147,483,647 trips.

    The trips are sorted once, over range partitions cut where the data lies, so neither a
    payment type, nor a busy minute, nor many copies of one trip fill a single task. A trip's number
    is its place in its partition plus the trips of its type in the partitions before.
    """
    keys = ["payment_type", PICKUP, "trip_id"]
    placed = (trips.select(*keys, F.monotonically_increasing_id().alias("copy")).orderBy(*keys, "copy")
              .select(*keys, F.monotonically_increasing_id().alias("place")))
    placed = write_once(placed, "sorted-trips").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(F.col("payment_type").alias("type"), F.col("part").alias("in_part")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("place").alias("first"))
    before = F.sum("trips").over(Window.partitionBy("type").orderBy("in_part").rowsBetween(
        Window.unboundedPreceding, -1))
    parts = parts.select("type", "in_part", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    same = F.col("payment_type").eqNullSafe(F.col("type")) & (F.col("part") == F.col("in_part"))
    return placed.join(parts, same).select(
        "trip_id", "payment_type", PICKUP, (F.col("place") + F.col("shift")).cast(count_type).alias("moving_payment_count"))


def payment_mode_summary(trips: DataFrame, count_type: str = "int") -> DataFrame:
    """Trips per payment type; the largest running number always equals that count
    (an ``int`` unless ``count_type`` says otherwise, as in ``running_payment_count``)."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("total_payments"))
            .withColumn("max_moving_count", F.col("total_payments").cast(count_type))
            .orderBy(F.desc("total_payments"), F.asc_nulls_last("payment_type")))


def top_vendors_on_date(trips: DataFrame, target_date: str = "2020-01-15", k: int = 2) -> DataFrame:
    """Top vendors by summed ``total_amount`` on one pickup date (half-open time range)."""
    day = dt.date.fromisoformat(target_date)
    start = _ts_literal(trips, PICKUP, f"{day.isoformat()} 00:00:00")
    end = _ts_literal(trips, PICKUP, f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00")
    return (trips.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end))
            .groupBy("VendorID")
            .agg(F.sum("total_amount").alias("total_revenue"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 F.sum("trip_distance").alias("total_distance"),
                 F.count(F.lit(1)).alias("trip_count"))
            .select("VendorID", F.lit(day.isoformat()).alias("date"), "total_revenue",
                    "total_passengers", "total_distance", "trip_count")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("VendorID"))
            .limit(k))


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed (pickup, dropoff) routes with the most passengers."""
    return (trips.groupBy("PULocationID", "DOLocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance").alias("avg_distance"))
            .orderBy(F.desc("total_passengers"), F.asc_nulls_last("PULocationID"),
                     F.asc_nulls_last("DOLocationID"))
            .limit(k))


def route_revenue_top(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed routes with the most revenue; sums equal to the cent tie and go by zone."""
    return (trips.groupBy("PULocationID", "DOLocationID")
            .agg(F.sum("Revenue").alias("total_revenue"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance").alias("avg_distance"))
            .orderBy(F.desc_nulls_last(F.round("total_revenue", 2)), F.asc_nulls_last("PULocationID"),
                     F.asc_nulls_last("DOLocationID"))
            .limit(k))


def recent_pickups(trips: DataFrame, seconds: int = 10, k: int = 10) -> DataFrame:
    """Top zones by passengers at or after the data's latest pickup minus ``seconds``.

    The latest pickup is a scalar subquery inside the plan, not a value fetched by
    the caller.
    """
    latest = trips.select(F.max(PICKUP)).scalar()
    cutoff = latest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return (trips.where(F.col(PICKUP) >= cutoff)
            .groupBy("PULocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("recent_passengers"),
                 F.count(F.lit(1)).alias("recent_trips"))
            .orderBy(F.desc("recent_passengers"), F.asc_nulls_last("PULocationID"))
            .limit(k))


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Revenue, trips and mean revenue per pickup date and hour."""
    return (trips.groupBy(pickup_date_text().alias("pickup_date"), pickup_hour().alias("pickup_hour"))
            .agg(F.sum("Revenue").alias("hourly_revenue"),
                 F.count(F.lit(1)).alias("trip_count"),
                 F.avg("Revenue").alias("avg_revenue_per_trip"))
            .orderBy("pickup_date", "pickup_hour"))


def vendor_market_share(trips: DataFrame) -> DataFrame:
    """Per-vendor statistics with percentage shares of trips and revenue.

    Shares come from a window over the grouped rows, one per vendor, never over trips.
    """
    per_vendor = trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("Revenue").alias("total_revenue"),
        F.avg("Revenue").alias("avg_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.stddev_samp("Revenue").alias("revenue_stddev"))
    everyone = Window.partitionBy()
    return per_vendor.select(
        "*",
        F.round(F.try_divide(F.col("total_trips") * 100.0, F.sum("total_trips").over(everyone)), 2)
        .alias("market_share_trips"),
        F.round(F.try_divide(F.col("total_revenue") * 100.0, F.sum("total_revenue").over(everyone)), 2)
        .alias("market_share_revenue"))


def vendor_daily_share(trips: DataFrame) -> DataFrame:
    """Each vendor's trips and revenue per pickup date, and its percentage of that date's.

    Shares are rounded from exact counts and cents; one is null if the date has no revenue to share.
    """
    cents = F.round(F.col("Revenue") * 100).cast("bigint")
    per_day = trips.groupBy(pickup_date_text().alias("pickup_date"), "VendorID").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("Revenue").alias("total_revenue"), F.sum(cents).alias("_cents"))
    day = Window.partitionBy("pickup_date")
    all_cents = F.sum("_cents").over(day)
    return per_day.select(
        "pickup_date", "VendorID", "total_trips", "total_revenue",
        rounded_mean(F.col("total_trips") * 100, F.sum("total_trips").over(day)).alias("market_share_trips"),
        rounded_mean(F.col("_cents") * 100 * F.signum(all_cents).cast("bigint"), F.abs(all_cents))
        .alias("market_share_revenue"))


def peak_hours(trips: DataFrame) -> DataFrame:
    """Trips, passengers, mean revenue and mean distance per pickup hour."""
    return (trips.groupBy(pickup_hour().alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 F.avg("Revenue").alias("avg_revenue"),
                 F.avg("trip_distance").alias("avg_distance"))
            .orderBy("pickup_hour"))


def _hotspots(trips: DataFrame, zone: str, prefix: str, suffix: str, k: int) -> DataFrame:
    return (trips.groupBy(zone)
            .agg(F.count(F.lit(1)).alias(f"{prefix}_count"),
                 F.sum("passenger_count").cast("bigint").alias(f"total_passengers_{prefix}"),
                 F.avg("Revenue").alias(f"avg_revenue_{suffix}"))
            .orderBy(F.desc(f"{prefix}_count"), F.asc_nulls_last(zone))
            .limit(k))


def pickup_hotspots(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pickup zones with the most trips."""
    return _hotspots(trips, "PULocationID", "pickup", "from_location", k)


def dropoff_hotspots(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` dropoff zones with the most trips."""
    return _hotspots(trips, "DOLocationID", "dropoff", "to_location", k)


def payment_type_stats(trips: DataFrame) -> DataFrame:
    """Per payment type: volume, revenue and tip percentage as a ratio of means."""
    return (trips.groupBy("payment_type", payment_description().alias("payment_description"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("Revenue").alias("total_revenue"),
                 F.avg("Revenue").alias("avg_revenue"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.avg("fare_amount").alias("_avg_fare"))
            .withColumn("avg_tip_percentage", F.try_divide(F.col("avg_tip"), F.col("_avg_fare")) * 100)
            .drop("_avg_fare")
            .orderBy(F.desc("transaction_count"), F.asc_nulls_last("payment_type")))


def payment_labels(trips: DataFrame) -> DataFrame:
    """Each trip's payment type with its description."""
    return trips.select("trip_id", "payment_type", payment_description().alias("payment_description"))


def distance_buckets(trips: DataFrame) -> DataFrame:
    """Each trip's distance band (inclusive upper bounds)."""
    return trips.select("trip_id", "trip_distance", distance_bucket().alias("distance_bucket"))


def distance_bucket_stats(trips: DataFrame) -> DataFrame:
    """Trips, mean revenue, fare and tip, and distance range per distance band."""
    return (trips.groupBy(distance_bucket().alias("distance_bucket"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("Revenue").alias("avg_revenue"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.min("trip_distance").alias("min_distance"),
                 F.max("trip_distance").alias("max_distance"))
            .orderBy(F.asc_nulls_first("avg_revenue"), "distance_bucket"))


def surge_by_time(trips: DataFrame) -> DataFrame:
    """Revenue per mile by weekday (1 = Sunday) and pickup hour."""
    return (trips.withColumn("_rpm", revenue_per_mile())
            .groupBy(F.dayofweek(PICKUP).alias("day_of_week"), pickup_hour().alias("pickup_hour"))
            .agg(F.avg("_rpm").alias("avg_revenue_per_mile"),
                 F.count(F.lit(1)).alias("trip_count"),
                 F.stddev_samp("_rpm").alias("revenue_per_mile_stddev"))
            .orderBy("day_of_week", "pickup_hour"))


def surge_by_time_bands(trips: DataFrame) -> DataFrame:
    """Revenue per mile by weekday (1 = Sunday), pickup hour and distance band."""
    return (trips.withColumn("_rpm", revenue_per_mile())
            .groupBy(F.dayofweek(PICKUP).alias("day_of_week"), pickup_hour().alias("pickup_hour"),
                     distance_bucket().alias("distance_bucket"))
            .agg(F.avg("_rpm").alias("avg_revenue_per_mile"),
                 F.count(F.lit(1)).alias("trip_count"),
                 F.stddev_samp("_rpm").alias("revenue_per_mile_stddev")))


def passenger_group_stats(trips: DataFrame) -> DataFrame:
    """Trips, revenue, distance, tips and revenue per passenger per passenger count."""
    return (trips.groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("Revenue").alias("total_revenue"),
                 F.avg("Revenue").alias("avg_revenue"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("tip_amount").alias("avg_tip"))
            .withColumn("revenue_per_passenger", F.try_divide(F.col("avg_revenue"), F.col("passenger_count")))
            .orderBy("passenger_count"))


def trip_summary(trips: DataFrame) -> DataFrame:
    """One row of totals, exact distinct counts and time range."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("VendorID").alias("unique_vendors"),
        F.count_distinct("PULocationID").alias("unique_pickup_locations"),
        F.count_distinct("DOLocationID").alias("unique_dropoff_locations"),
        F.min(PICKUP).alias("earliest_trip"),
        F.max(PICKUP).alias("latest_trip"),
        F.sum("Revenue").alias("total_revenue"),
        F.avg("Revenue").alias("avg_revenue"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.avg("trip_distance").alias("avg_distance"))


def table_quality_check(table: DataFrame) -> DataFrame:
    """One-row check of a published trip table."""
    return table.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("VendorID").alias("unique_vendors"),
        F.min(PICKUP).alias("earliest_trip"),
        F.max(PICKUP).alias("latest_trip"),
        F.avg("Revenue").alias("avg_revenue"))


def calendar_flags(trips: DataFrame) -> DataFrame:
    """Leap-year and last-Saturday-of-month flags for every distinct pickup date."""
    from tollgate.functions.calendar import is_leap_year, last_saturday_of_month

    dates = trips.select(F.to_date(PICKUP).alias("pickup_date")).where(F.col("pickup_date").isNotNull()).distinct()
    return dates.select(
        "pickup_date",
        is_leap_year(F.year("pickup_date")).alias("is_leap_year"),
        last_saturday_of_month("pickup_date").alias("last_saturday"),
    ).withColumn("is_last_saturday", F.col("pickup_date") == F.col("last_saturday"))


def sample_hit_probability(trips: DataFrame, k: int = 2, group_col: str = "PULocationID",
                           flag: Column | None = None) -> DataFrame:
    """Per group, the chance that ``k`` rows drawn without replacement include a flagged one.

    1 - prod_{i<k} (n-m-i)/(n-i), rounded to 4 places; null when k > n.
    """
    flag = F.col("store_and_fwd_flag") == "Y" if flag is None else flag
    counts = trips.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(flag, F.lit(False))).alias("m"))
    if k <= 0:
        miss = F.lit(1.0)
    else:
        miss = F.aggregate(
            F.sequence(F.lit(0), F.lit(k - 1)), F.lit(1.0).cast("double"),
            lambda acc, i: acc * (F.col("n") - F.col("m") - i) / (F.col("n") - i))
    return counts.select(
        group_col, "n", "m",
        F.when(F.lit(k) > F.col("n"), F.lit(None).cast("double"))
        .otherwise(F.round(F.round(1 - miss, 13), 4)).alias("probability"))  # drops the product's own rounding first
