"""Per-class profile of the training rows: counts, lengths, histogram, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genrecast.operators.sizing import small_table
from genrecast.session import written

LABEL = "genre"


def class_counts(train: DataFrame, label: str = LABEL) -> DataFrame:
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("n_songs"))


def class_avg_length(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Mean lyrics length in characters (code points) per class."""
    return train.groupBy(label).agg(F.avg(F.length("lyrics")).alias("avg_length"))


def distinct_classes(train: DataFrame, label: str = LABEL) -> DataFrame:
    return train.select(label).distinct()


def min_class_count(train: DataFrame, label: str = LABEL) -> DataFrame:
    return class_counts(train, label).agg(F.min("n_songs").alias("n_min"))


def _with_weights(per_class: DataFrame) -> DataFrame:
    # per_class holds one row per class, so the global window sees K rows only.
    everything = Window.partitionBy()
    return per_class.withColumn(
        "weight",
        F.sum("n_songs").over(everything)
        / (F.count(F.lit(1)).over(everything) * F.col("n_songs")),
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """weight = N / (K * n_c): rows of rare classes count more, total weight stays N."""
    return _with_weights(class_counts(train, label)).select(label, "n_songs", "weight")


def class_profile(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Count, mean length and balancing weight per class, from one aggregation."""
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_songs"), F.avg(F.length("lyrics")).alias("avg_length")
    )
    return _with_weights(per_class).select(label, "n_songs", "avg_length", "weight")


def attach_class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Every training row with its class weight (broadcast join of the K-row table)."""
    spark = train.sparkSession
    weights = small_table(spark, class_weights(train, label).select(label, "weight"))
    return train.join(weights, label, "left")


def length_histogram(spark: SparkSession, train: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of lyrics lengths from the shortest to the longest.

    Bin b = min(floor((len - lo) * bins / (hi - lo)), bins - 1), in integer arithmetic;
    when all lengths are equal every row is in bin 0. Empty bins are reported with 0.
    The data is read once: rows are counted per distinct length, and the range and
    the bins come from that small table.
    """
    by_length = train.groupBy(F.length("lyrics").cast("bigint").alias("len"))
    per_length = written(by_length.agg(F.count(F.lit(1)).alias("n")), "length-counts")
    lo, hi = per_length.agg(F.min("len"), F.max("len")).first()
    if lo is None:
        lo = hi = 0
    span = hi - lo
    if span == 0:
        bin_of = F.lit(0)
    else:
        exact = F.expr(f"(len - {lo}) * {bins} div {span}")
        bin_of = F.least(exact, F.lit(bins - 1)).cast("int")
    counts = per_length.groupBy(bin_of.alias("bin")).agg(F.sum("n").alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo)) + F.col("bin") * F.lit(float(span)) / F.lit(bins)).alias("bin_start"),
            (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(float(span)) / F.lit(bins)).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def length_quantiles(train: DataFrame, label: str = LABEL, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of lyrics length per class (rank error 1/accuracy)."""
    q = F.percentile_approx(F.length("lyrics"), [0.25, 0.5, 0.75], accuracy)
    return train.groupBy(label).agg(q.alias("q")).select(
        label,
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )
