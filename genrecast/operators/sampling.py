"""Class balancing: an exact repeatable undersample and the seeded Bernoulli one."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genrecast.functions.split import md5_hex
from genrecast.operators.profiling import class_counts
from genrecast.operators.sizing import broadcast_bounded
from genrecast.session import written

KEY = "song_id"
LABEL = "genre"
# 16**4 hash-prefix buckets per class: the bucket plan stays small while each bucket
# holds a tiny share of even the largest class.
_PREFIX_HEX = 4


def smallest_class_size(train: DataFrame, label: str = LABEL) -> int:
    return class_counts(train, label).agg(F.min("n_songs")).first()[0] or 0


def undersample_exact(
    train: DataFrame, n_keep: int | None = None, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Keep, per class, the ``n_keep`` rows first in (md5(key), key) order.

    ``n_keep`` defaults to the smallest class size. Instead of sorting a whole class in
    one task, rows are grouped by a hash prefix; cumulative bucket counts per class
    decide which buckets are kept whole, and only the one boundary bucket per class is
    ordered row by row.
    """
    if n_keep is None:
        n_keep = smallest_class_size(train, label)
    digest = md5_hex(F.col(key))
    rows = train.select(
        key,
        label,
        digest.alias("_h"),
        F.conv(F.substring(digest, 1, _PREFIX_HEX), 16, 10).cast("int").alias("_p"),
    )
    running = Window.partitionBy(label).orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    plan = (
        rows.groupBy(label, "_p")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_before", F.col("_cum") - F.col("_n"))
        .where(F.col("_before") < n_keep)
        .select(
            label,
            "_p",
            (F.col("_cum") <= n_keep).alias("_whole"),
            (F.lit(n_keep) - F.col("_before")).alias("_take"),
        )
    )
    plan = written(plan, "undersample-plan")
    chosen = rows.join(broadcast_bounded(plan, 2_000_000), [label, "_p"])
    whole = chosen.where(F.col("_whole"))
    order = Window.partitionBy(label, "_p").orderBy("_h", key)
    boundary = (
        chosen.where(~F.col("_whole"))
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= F.col("_take"))
    )
    return whole.select(key, label).unionByName(boundary.select(key, label))


def undersample_sampled(train: DataFrame, key: str = KEY, label: str = LABEL, seed: int = 42) -> DataFrame:
    """Keep each row of class c with probability n_min / n_c (smallest class kept whole).

    A seeded hash of the key decides, so neither row order nor partitioning matters.
    """
    counts = class_counts(train, label)
    rates = counts.crossJoin(F.broadcast(counts.agg(F.min("n_songs").alias("_least")))).select(
        F.col(label).alias("_class"), (F.col("_least") / F.col("n_songs")).alias("_rate")
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**53)) / F.lit(float(2**53))
    joined = train.join(broadcast_bounded(rates), F.col(label) == F.col("_class"))
    return joined.where(draw < F.col("_rate")).select(key, label)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Rows of every frame (union all, matched by column name)."""
    return functools.reduce(DataFrame.unionByName, frames)
