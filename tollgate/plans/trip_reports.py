"""Trip report jobs over the ``trips`` table of a data folder.

Each job reads only the columns its report needs (Spark prunes the Parquet scan),
applies the cleaning filter at the scan, and returns the report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import fleet, trip_quality
from tollgate.operators import trips as ops
from tollgate.tables import read_table


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips table."""
    return read_table(spark, data_dir, "trips")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with Revenue."""
    return ops.prepare_trips(load_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing the cleaning filter."""
    return ops.clean_trips(load_trips(spark, data_dir))


def trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips with Revenue."""
    return ops.add_revenue(load_trips(spark, data_dir))


def passengers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per pickup zone."""
    return ops.passengers_by_area(cleaned(spark, data_dir))


def fare_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares per vendor."""
    return ops.fare_by_vendor(cleaned(spark, data_dir))


def running_payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips numbered by pickup time within payment type."""
    return ops.running_payment_count(cleaned(spark, data_dir))


def payment_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type."""
    return ops.payment_mode_summary(cleaned(spark, data_dir))


def top_vendors_on_date(spark: SparkSession, data_dir: str, target_date: str = "2020-01-15") -> DataFrame:
    """Top two vendors on one date."""
    return ops.top_vendors_on_date(cleaned(spark, data_dir), target_date)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten routes by passengers."""
    return ops.top_routes(cleaned(spark, data_dir))


def recent_pickups(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Top zones in the last seconds of data."""
    return ops.recent_pickups(cleaned(spark, data_dir), seconds)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per date and hour."""
    return ops.revenue_trend(cleaned(spark, data_dir))


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor statistics and market shares."""
    return ops.vendor_market_share(cleaned(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day."""
    return ops.peak_hours(cleaned(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty pickup zones."""
    return ops.pickup_hotspots(cleaned(spark, data_dir))


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty dropoff zones."""
    return ops.dropoff_hotspots(cleaned(spark, data_dir))


def payment_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per payment type."""
    return ops.payment_type_stats(cleaned(spark, data_dir))


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment descriptions of all trips."""
    return ops.payment_labels(load_trips(spark, data_dir))


def distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance bands of all trips."""
    return ops.distance_buckets(load_trips(spark, data_dir))


def distance_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per distance band."""
    return ops.distance_bucket_stats(cleaned(spark, data_dir))


def surge_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per mile by weekday and hour."""
    return ops.surge_by_time(cleaned(spark, data_dir))


def passenger_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per passenger count."""
    return ops.passenger_group_stats(cleaned(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of cleaned trips."""
    return ops.trip_summary(cleaned(spark, data_dir))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leap-year and last-Saturday flags per pickup date."""
    return ops.calendar_flags(load_trips(spark, data_dir))


def sample_hit_probability(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Per pickup zone, the chance a sample includes a stored-and-forwarded trip."""
    return ops.sample_hit_probability(load_trips(spark, data_dir), k)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw trip records per data problem."""
    return trip_quality.trip_quality_report(load_trips(spark, data_dir))


def dedupe_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per trip id."""
    return trip_quality.dedupe_trip_records(load_trips(spark, data_dir))


def surge_by_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per mile by weekday, hour and distance band."""
    return ops.surge_by_time_bands(cleaned(spark, data_dir))


def vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's daily share of trips and revenue."""
    return ops.vendor_daily_share(cleaned(spark, data_dir))


def route_revenue_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten routes by revenue."""
    return ops.route_revenue_top(cleaned(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most trips under way at once and when."""
    return fleet.peak_trips_under_way(load_trips(spark, data_dir))


def taxis_needed_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the taxis that must stand ready before the first trip."""
    return fleet.taxis_needed_by_zone(load_trips(spark, data_dir))


def reconcile_trip_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records whose total is not the sum of their charges."""
    return trip_quality.reconcile_trip_charges(load_trips(spark, data_dir), read_table(spark, data_dir, "trip_surcharges"))
