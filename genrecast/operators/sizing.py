"""Size-checked broadcasting of small tables.

A side is broadcast only after its size is checked against a row bound; beyond the
bound it is returned unchanged and the planner shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Class tables (one row per genre) stay far below this; anything larger is joined by
# shuffle.
MAX_BROADCAST_ROWS = 200_000


def broadcast_bounded(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows.

    Meant for tables that are cached or cheap to recompute, since the check counts them.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def small_table(spark: SparkSession, table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """An aggregated table of at most ``max_rows`` rows, materialised once and broadcast.

    The table is computed by one job; if it is within the bound, its rows become a
    local relation that every later join broadcasts without recomputing the
    aggregation. A larger table is returned unchanged (joined by shuffle).
    """
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return table
    return F.broadcast(spark.createDataFrame(rows, table.schema))
