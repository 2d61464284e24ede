"""Several trip reports from one scan: a single grouping-sets aggregation.

The further analyses group the same cleaned trips by nine different keys. Instead
of nine scans and nine shuffles, one ``GROUPING SETS`` aggregate computes every
statistic for every key set; Spark expands each row once per set and combines
map-side, so the shuffle carries only grouped rows. Each report then selects its
key set by grouping id from the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.trips import distance_bucket, payment_description, pickup_date_text, pickup_hour, revenue_per_mile

PICKUP = "tpep_pickup_datetime"

KEYS = ("pickup_date", "pickup_hour", "day_of_week", "VendorID", "PULocationID", "DOLocationID", "payment_type",
        "distance_bucket", "passenger_count")

# The key set of each report.
REPORT_KEYS = {
    "revenue_trend": ("pickup_date", "pickup_hour"),
    "peak_hours": ("pickup_hour",),
    "surge_by_time": ("day_of_week", "pickup_hour"),
    "vendor_market_share": ("VendorID",),
    "pickup_hotspots": ("PULocationID",),
    "dropoff_hotspots": ("DOLocationID",),
    "payment_type_stats": ("payment_type",),
    "distance_bucket_stats": ("distance_bucket",),
    "passenger_group_stats": ("passenger_count",),
}


def grouping_id_of(keys: tuple[str, ...]) -> int:
    """Spark's grouping id for a key set: one bit per key left out, first key highest."""
    width = len(KEYS)
    return sum(1 << (width - 1 - i) for i, k in enumerate(KEYS) if k not in keys)


def report_cube(trips: DataFrame) -> DataFrame:
    """Every statistic of the further analyses for every report key set, in one aggregate."""
    keyed = trips.select(
        pickup_date_text().alias("pickup_date"), pickup_hour().alias("pickup_hour"),
        F.dayofweek(PICKUP).alias("day_of_week"), "VendorID", "PULocationID", "DOLocationID", "payment_type",
        distance_bucket().alias("distance_bucket"), "passenger_count",
        "Revenue", "trip_distance", "tip_amount", "fare_amount", revenue_per_mile().alias("_rpm"))
    sets = [[F.col(k) for k in keys] for keys in REPORT_KEYS.values()]
    return keyed.groupingSets(sets, *KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("Revenue").alias("total_revenue"),
        F.avg("Revenue").alias("avg_revenue"),
        F.stddev_samp("Revenue").alias("revenue_stddev"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.avg("trip_distance").alias("avg_distance"),
        F.min("trip_distance").alias("min_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("_rpm").alias("avg_revenue_per_mile"),
        F.stddev_samp("_rpm").alias("revenue_per_mile_stddev"))


def _rows_of(cube: DataFrame, report: str) -> DataFrame:
    return cube.where(F.col("gid") == grouping_id_of(REPORT_KEYS[report]))


def reports_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The nine further reports, shaped and ordered as their single-report operators."""
    everyone = Window.partitionBy()

    def col(name: str) -> Column:
        return F.col(name)

    vendors = _rows_of(cube, "vendor_market_share")
    payment = _rows_of(cube, "payment_type_stats")
    return {
        "revenue_trend": _rows_of(cube, "revenue_trend").select(
            "pickup_date", "pickup_hour", col("total_revenue").alias("hourly_revenue"), "trip_count",
            col("avg_revenue").alias("avg_revenue_per_trip")).orderBy("pickup_date", "pickup_hour"),
        "peak_hours": _rows_of(cube, "peak_hours").select(
            "pickup_hour", "trip_count", "total_passengers", "avg_revenue", "avg_distance").orderBy("pickup_hour"),
        "surge_by_time": _rows_of(cube, "surge_by_time").select(
            "day_of_week", "pickup_hour", "avg_revenue_per_mile", "trip_count", "revenue_per_mile_stddev")
        .orderBy("day_of_week", "pickup_hour"),
        "vendor_market_share": vendors.select(
            "VendorID", col("trip_count").alias("total_trips"), "total_revenue", "avg_revenue", "avg_distance",
            "avg_passengers", "revenue_stddev",
            F.round(F.try_divide(col("trip_count") * 100.0, F.sum("trip_count").over(everyone)), 2)
            .alias("market_share_trips"),
            F.round(F.try_divide(col("total_revenue") * 100.0, F.sum("total_revenue").over(everyone)), 2)
            .alias("market_share_revenue")),
        "pickup_hotspots": _rows_of(cube, "pickup_hotspots").select(
            "PULocationID", col("trip_count").alias("pickup_count"),
            col("total_passengers").alias("total_passengers_pickup"),
            col("avg_revenue").alias("avg_revenue_from_location"))
        .orderBy(F.desc("pickup_count"), F.asc_nulls_last("PULocationID")).limit(20),
        "dropoff_hotspots": _rows_of(cube, "dropoff_hotspots").select(
            "DOLocationID", col("trip_count").alias("dropoff_count"),
            col("total_passengers").alias("total_passengers_dropoff"),
            col("avg_revenue").alias("avg_revenue_to_location"))
        .orderBy(F.desc("dropoff_count"), F.asc_nulls_last("DOLocationID")).limit(20),
        "payment_type_stats": payment.select(
            "payment_type", payment_description().alias("payment_description"),
            col("trip_count").alias("transaction_count"), "total_revenue", "avg_revenue", "avg_tip",
            (F.try_divide(col("avg_tip"), col("avg_fare")) * 100).alias("avg_tip_percentage"))
        .orderBy(F.desc("transaction_count"), F.asc_nulls_last("payment_type")),
        "distance_bucket_stats": _rows_of(cube, "distance_bucket_stats").select(
            "distance_bucket", "trip_count", "avg_revenue", "avg_fare", "avg_tip", "min_distance", "max_distance")
        .orderBy(F.asc_nulls_first("avg_revenue"), "distance_bucket"),
        "passenger_group_stats": _rows_of(cube, "passenger_group_stats").select(
            "passenger_count", "trip_count", "total_revenue", "avg_revenue", "avg_distance", "avg_tip",
            F.try_divide(col("avg_revenue"), col("passenger_count")).alias("revenue_per_passenger"))
        .orderBy("passenger_count"),
    }
