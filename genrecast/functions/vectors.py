"""Sparse parts of ML vectors as plain arrays; dense vectors get the indices ``0..size-1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_parts(vector: Column) -> Column:
    """struct(indices array<int>, values array<double>) of a vector column."""
    v = F.unwrap_udt(vector)
    dense = F.transform(v["values"], lambda _, i: i)
    return F.struct(F.when(v["type"] == 0, v["indices"]).otherwise(dense).alias("indices"), v["values"].alias("values"))
