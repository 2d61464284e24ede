"""Continuously updated fare statistics per vendor over trips arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.functions.trips import valid_trip
from tollgate.streaming.sinks import replace_writer, run


def fare_by_vendor_stream(trips: DataFrame) -> DataFrame:
    """Streaming aggregation; its running state lives in the query's checkpoint."""
    return (trips.where(valid_trip())
            .groupBy("VendorID")
            .agg(F.avg("fare_amount").alias("avg_fare"),
                 F.avg("total_amount").alias("avg_total_earning"),
                 F.count(F.lit(1)).alias("trip_count")))


def run_fare_by_vendor(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                       once: bool = True, every: str = "1 minute", files_per_batch: int | None = None):
    """Keep ``target`` equal to the per-vendor statistics of every trip seen so far."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    result = fare_by_vendor_stream(reader.parquet(source))
    builder = (result.writeStream.outputMode("complete").foreachBatch(replace_writer(target))
               .option("checkpointLocation", checkpoint))
    return run(builder, once, every)
