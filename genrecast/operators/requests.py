"""Incoming scoring requests: first arrivals, validation and row ids.

A request may be delivered more than once (retries, repeated exports). It is judged
on its earliest arrival; copies with the same request id and arrival time are
identical, so that row is well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions.text import REJECT_MESSAGE, is_scorable, trimmed_length

_FIELDS = ("client_id", "channel", "sent_at", "lyrics")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id from its earliest arrival, plus ``n_deliveries``.

    ``min`` of a struct led by ``arrived_at`` is a partial aggregate, so retries are
    collapsed map-side before the shuffle.
    """
    first = F.min(F.struct("arrived_at", *_FIELDS))
    return requests.groupBy("request_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("n_deliveries")
    ).select(
        "request_id",
        *[F.col(f"_first.{c}").alias(c) for c in ("client_id", "channel", "sent_at")],
        F.col("_first.arrived_at").alias("first_arrived_at"),
        F.col("_first.lyrics").alias("lyrics"),
        "n_deliveries",
    )


def validate(first: DataFrame) -> DataFrame:
    """Adds ``trimmed_length`` (null for null lyrics) and ``is_valid``."""
    return first.withColumn("trimmed_length", trimmed_length(F.col("lyrics"))).withColumn(
        "is_valid", is_scorable(F.col("lyrics"))
    )


def with_error(first: DataFrame) -> DataFrame:
    """Adds ``error``: the rejection message for lyrics too short to score, else null."""
    return first.withColumn(
        "error", F.when(~is_scorable(F.col("lyrics")), F.lit(REJECT_MESSAGE))
    )


def assign_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique bigint per row, stable for a given input layout (partition id + offset)."""
    return df.withColumn(name, F.monotonically_increasing_id())
