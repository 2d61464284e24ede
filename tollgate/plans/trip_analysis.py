"""End-to-end trip jobs: CSV analysis, further analyses, and publishing a trip table.

Reports are written as Parquet folders under an output folder when one is given, so
each job leaves its results in storage rather than printing them. Reports computed
from a published table read its Parquet files, not the original CSV.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import trips as ops
from tollgate.operators.trip_cube import report_cube, reports_from_cube
from tollgate.sources.csv import read_trip_csv
from tollgate.sources.tables import (
    describe_columns,
    storage_details,
    write_external_table,
)


@dataclass
class TripAnalysis:
    """The trip rows a job produced, with its named reports."""

    trips: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def write_reports(reports: dict[str, DataFrame], out_dir: str | None, parallel: int = 4) -> None:
    """Write each report to ``<out_dir>/<name>``.

    The reports are independent Spark jobs, so up to ``parallel`` of them are
    submitted at once and share the cluster instead of queueing behind each other.
    """
    if out_dir is None:
        return

    def write(item: tuple[str, DataFrame]) -> None:
        name, report = item
        report.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, reports.items()))


def core_reports(trips: DataFrame, target_date: str = "2020-01-15", recent_seconds: int = 10) -> dict[str, DataFrame]:
    """The six reports of the main trip analysis, over cleaned trips with Revenue."""
    return {
        "passengers_by_area": ops.passengers_by_area(trips),
        "fare_by_vendor": ops.fare_by_vendor(trips),
        "payment_mode_summary": ops.payment_mode_summary(trips),
        "top_vendors_on_date": ops.top_vendors_on_date(trips, target_date),
        "top_routes": ops.top_routes(trips),
        "recent_pickups": ops.recent_pickups(trips, recent_seconds),
    }


def further_reports(trips: DataFrame) -> dict[str, DataFrame]:
    """The further analyses over cleaned trips with Revenue."""
    return {
        "revenue_trend": ops.revenue_trend(trips),
        "vendor_market_share": ops.vendor_market_share(trips),
        "peak_hours": ops.peak_hours(trips),
        "pickup_hotspots": ops.pickup_hotspots(trips),
        "dropoff_hotspots": ops.dropoff_hotspots(trips),
        "payment_type_stats": ops.payment_type_stats(trips),
        "distance_bucket_stats": ops.distance_bucket_stats(trips),
        "passenger_group_stats": ops.passenger_group_stats(trips),
        "surge_by_time": ops.surge_by_time(trips),
    }


def trip_analysis_main(spark: SparkSession, csv_root: str, table_name: str, table_path: str,
                       view_name: str = "trips", report_dir: str | None = None) -> TripAnalysis:
    """Read trip CSV files with the declared schema, clean, add Revenue, publish, report.

    The cleaned trips are published once as an external Parquet table and exposed as
    a SQL view; the six reports then read that table.
    """
    cleaned = ops.prepare_trips(read_trip_csv(spark, csv_root))
    table = write_external_table(cleaned, table_name, table_path)
    table.createOrReplaceTempView(view_name)
    reports = core_reports(table)
    write_reports(reports, report_dir)
    return TripAnalysis(table, reports)


def advanced_trip_analysis(trips: DataFrame, report_dir: str | None = None, single_pass: bool = True) -> TripAnalysis:
    """Further analyses over raw trips; the returned rows are the one-row summary.

    With ``single_pass`` the nine reports come from one grouping-sets aggregate (one
    scan and one shuffle instead of nine; each report reads about ten of the trip
    columns, so this cuts the data read several times over), kept in memory while
    the reports are written. Without it each report is its own scan, which is
    cheaper when the table is small or cached. The summary is a separate scan.
    """
    prepared = ops.prepare_trips(trips)
    cube = None
    if single_pass:
        cube = report_cube(prepared).persist(StorageLevel.MEMORY_AND_DISK)
        if report_dir is not None:
            cube.count()
        reports = reports_from_cube(cube)
    else:
        reports = further_reports(prepared)
    write_reports(reports, report_dir)
    if cube is not None and report_dir is not None:
        cube.unpersist()
    return TripAnalysis(ops.trip_summary(prepared), reports)


def publish_trips(trips: DataFrame, table_name: str, table_path: str, view_name: str | None = None,
                  partition_by_date: bool = False, report_dir: str | None = None) -> TripAnalysis:
    """Drop invalid fares, passengers and distances (timestamps unchecked), add Revenue,
    replace the external Parquet table, then describe and check it. The reports ``columns``,
    ``storage`` and ``quality`` are written under ``report_dir`` if it is given.

    With ``partition_by_date`` the table gains a ``pickup_date`` column and one folder
    per date, so queries that filter on it read only the matching folders.
    """
    spark = trips.sparkSession
    prepared = ops.prepare_trips(trips, check_timestamps=False)
    partitions = None
    if partition_by_date:
        prepared = prepared.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
        partitions = ["pickup_date"]
    published = write_external_table(prepared, table_name, table_path, partitions)
    if view_name:
        published.createOrReplaceTempView(view_name)
    reports = {
        "columns": describe_columns(spark, table_name),
        "storage": storage_details(spark, table_name),
        "quality": ops.table_quality_check(published),
    }
    write_reports(reports, report_dir)
    return TripAnalysis(published, reports)
