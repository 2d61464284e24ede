"""tollgate: taxi-trip analytics, relational reports and data-loading jobs on Spark.

Every public operator takes and returns DataFrames; jobs compose them and read or
write tables, files and databases through Spark's own sources and catalogs.
"""

__version__ = "0.1.0"
