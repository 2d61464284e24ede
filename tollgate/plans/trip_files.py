"""Loading landed trip files, with malformed lines set aside instead of losing their cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tollgate.functions.cells import is_blank, split_cells
from tollgate.sources.csv import TRIP_SCHEMA

# How a cell of each type must be written; any text is a valid string.
WRITTEN = {
    IntegerType(): r"^[+-]?[0-9]+$",
    DoubleType(): r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    TimestampNTZType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}
QUARANTINE = StructType([
    StructField("file_path", StringType()),
    StructField("line_number", IntegerType()),
    StructField("line", StringType()),
    StructField("cell_count", IntegerType()),
    StructField("bad_columns", ArrayType(StringType())),
])


def _value(cell: Column, kind: DataType) -> Column:
    """A cell as its type; null if it is empty or not written as such."""
    return F.when(cell.rlike(WRITTEN[kind]), cell.try_cast(kind)) if kind in WRITTEN else cell


def load_trip_files(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Load the data lines of trip files into the new folder ``target``; returns the trips and the quarantine.

    ``lines`` has ``file_path``, ``line_number`` (1 is the header) and ``line``. A line is malformed if it does not have a cell
    for each of the trip columns, or one of them is neither empty nor valid for its type. The quarantine lists these lines with
    their number of cells and the columns with invalid cells; all others are trips. Blank lines are passed over.

    The lines are read and checked once, and written to two partitions of one folder.
    """
    data = lines.where((F.col("line_number") > 1) & ~is_blank(F.col("line"))).withColumn("cells", split_cells(F.col("line")))
    cells = {f.name: F.nullif(F.get("cells", F.lit(i)), F.lit("")) for i, f in enumerate(TRIP_SCHEMA)}
    typed = data.select("file_path", "line_number", "line", F.size("cells").alias("cell_count"), F.struct(*(
        F.struct(cells[f.name].alias("cell"), _value(cells[f.name], f.dataType).alias("value")).alias(f.name)
        for f in TRIP_SCHEMA)).alias("row"))
    bad = F.array_compact(F.array(*(
        F.when(F.col(f"row.{c}.cell").isNotNull() & F.col(f"row.{c}.value").isNull(), F.lit(c)) for c in TRIP_SCHEMA.names)))
    checked = typed.withColumn("bad_columns", bad)
    malformed = (F.col("cell_count") != len(TRIP_SCHEMA)) | (F.size("bad_columns") > 0)
    checked.select(*(F.when(malformed, F.col(c)).alias(c) for c in QUARANTINE.names),
                   *(F.when(~malformed, F.col(f"row.{c}.value")).alias(c) for c in TRIP_SCHEMA.names),
                   malformed.alias("malformed")).write.partitionBy("malformed").parquet(target)

    schema = StructType([*QUARANTINE.fields, *TRIP_SCHEMA.fields, StructField("malformed", BooleanType())])
    written = lines.sparkSession.read.schema(schema).parquet(target)
    return written.where("NOT malformed").select(*TRIP_SCHEMA.names), written.where("malformed").select(*QUARANTINE.names)
