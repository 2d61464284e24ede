"""Jobs over a data folder's tables that write their results to shared storage.

Output goes to a fresh folder under the session's ``spark.checkpoint.dir`` (see
``session.work_folder``), and each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import fares
from tollgate.operators import trips as trip_ops
from tollgate.plans import incremental, landed_records, trip_analysis, trip_files
from tollgate.session import work_folder
from tollgate.sources import exports
from tollgate.sources.landing import route_files
from tollgate.sources.tables import write_external_table
from tollgate.tables import read_table

PUBLISHED_TABLE = "nyc_taxi_data"
TRIPS_VIEW = "taxi_data"

# Spark SQL run over the trips view by default: what a mile brings in at each rate.
RATE_REVENUE_SQL = f"""
SELECT RatecodeID, COUNT(*) AS trips, ROUND(SUM(Revenue) / SUM(trip_distance), 2) AS revenue_per_mile
FROM {TRIPS_VIEW}
GROUP BY RatecodeID
"""


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned trips with Revenue as an external Parquet table; return the table.

    The reports on its columns, storage and quality are written beside it, to ``<table folder>-reports``.
    """
    path = work_folder(spark, "published-trips")
    return trip_analysis.publish_trips(read_table(spark, data_dir, "trips"), PUBLISHED_TABLE, path,
                                       report_dir=f"{path}-reports").trips


def sql_over_view(spark: SparkSession, data_dir: str, statement: str = RATE_REVENUE_SQL) -> DataFrame:
    """Expose cleaned trips with Revenue as the SQL view ``taxi_data`` and run ``statement``."""
    trip_ops.prepare_trips(read_table(spark, data_dir, "trips")).createOrReplaceTempView(TRIPS_VIEW)
    return spark.sql(statement)


def sink_external_table(spark: SparkSession, data_dir: str, table_name: str = "trips_external") -> DataFrame:
    """Write trips as an external Parquet table (replacing it) and read it back by name."""
    path = work_folder(spark, "external-trips")
    return write_external_table(read_table(spark, data_dir, "trips"), table_name, path)


def advanced_trip_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the further trip analyses to the work folder; return the summary row."""
    out = work_folder(spark, "trip-reports")
    return trip_analysis.advanced_trip_analysis(read_table(spark, data_dir, "trips"), out).trips


def estimate_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and actual fares of every tenth trip id, from a stored model of all other trips."""
    trips = trip_ops.clean_trips(read_table(spark, data_dir, "trips"))
    held_out = F.coalesce(F.col("trip_id") % 10 == 0, F.lit(False))
    model = work_folder(spark, "fare-model")
    fares.learn_fares(trips.where(~held_out), model)
    return fares.estimate_fares(trips.where(held_out), model).select("trip_id", "fare_amount", "estimated_fare")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop orders to CSV and read the export back with the source types."""
    orders = _orders(spark, data_dir)
    path = exports.export_csv(orders, work_folder(spark, "exports"), "shop_orders")
    return exports.read_csv_export(spark, path, orders.schema)


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop orders to Parquet and read the export back."""
    return spark.read.parquet(exports.export_parquet(_orders(spark, data_dir), work_folder(spark, "exports"),
                                                     "shop_orders"))


def export_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop orders to Avro and read the export back."""
    return exports.read_avro(spark, exports.export_avro(_orders(spark, data_dir), work_folder(spark, "exports"),
                                                        "shop_orders"))


def export_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop orders to CSV, Parquet and Avro; return the manifest."""
    return exports.export_all_formats(_orders(spark, data_dir), work_folder(spark, "exports"), "shop_orders")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """New mark of the orders table against a fresh control table."""
    control = work_folder(spark, "marks")
    return incremental.high_water_marks(spark, _orders(spark, data_dir), "orders", control)


def route_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the files listed in the landing manifest table ``landing_lines``."""
    listed = read_table(spark, data_dir, "landing_lines").select("file_path").distinct()
    return route_files(listed)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed file that has a target."""
    return landed_records.validate_landing_files(_landed(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of each customer's master record."""
    return landed_records.customer_history(_landed(spark, data_dir))


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed orders with the customer's record as it stood on the order date."""
    return landed_records.orders_with_customer_as_of(_landed(spark, data_dir))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed trip files into a typed table; return the malformed lines."""
    lines = _landed(spark, data_dir).where("file_path LIKE '%/trips/%'")
    return trip_files.load_trip_files(lines, work_folder(spark, "trip-files"))[1]
