"""Struct expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Replace each top-level struct column by one column per field, ``<column>_<field>``.

    Only one level is expanded; arrays and maps are left alone. New columns follow the
    remaining columns. A generated name that clashes with an existing one raises.
    """
    plain = [f.name for f in df.schema.fields if not isinstance(f.dataType, StructType)]
    taken = set(plain)
    expanded = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                name = f"{field.name}{separator}{sub.name}"
                if name in taken:
                    raise ValueError(f"flattened column {name!r} clashes with an existing column")
                taken.add(name)
                expanded.append(F.col(field.name).getField(sub.name).alias(name))
    return df.select(*[F.col(c) for c in plain], *expanded)
