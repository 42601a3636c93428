"""Train/test splits: the stable keyed hash split and the seeded random split."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions.split import TRAIN_PERCENT, md5_bucket
from genrecast.operators.sizing import small_table

KEY = "song_id"


def hash_split(clean: DataFrame, key: str = KEY, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Adds ``bucket`` (0..99) and ``is_train`` (bucket < train_percent)."""
    return clean.withColumn("bucket", md5_bucket(F.col(key))).withColumn(
        "is_train", F.col("bucket") < train_percent
    )


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_train")).drop("bucket", "is_train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_train")).drop("bucket", "is_train")


def split_counts(split: DataFrame) -> DataFrame:
    """Rows on each side, counted in one aggregation."""
    return split.groupBy("is_train").agg(F.count(F.lit(1)).alias("n_songs"))


def random_split(clean: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Seeded random split with ``randomSplit``; adds ``is_train`` for the first side.

    Sides are reproducible for the same input and partition layout only; prefer
    :func:`hash_split` when sides must survive reruns on other layouts.
    """
    train, test = clean.randomSplit(list(weights), seed)
    return train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False))
    )


def train_lyrics(split: DataFrame) -> DataFrame:
    """Distinct lyrics of the train side with the rows and genres that have them."""
    return (
        train_rows(split)
        .groupBy("lyrics", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lyrics")
        .agg(F.sum("n").cast("bigint").alias("n_train_matches"), F.collect_list("genre").alias("train_genres"))
    )


def split_leakage(split: DataFrame, known: DataFrame, key: str = KEY) -> DataFrame:
    """Test rows whose exact lyrics are in ``known``, the written table of :func:`train_lyrics`.

    As both sides of the join come straight from a table, lyrics shared by very many test
    rows are split over several tasks.
    """
    return test_rows(split).join(known, "lyrics").select(
        key,
        "n_train_matches",
        F.array_contains("train_genres", F.col("genre")).alias("same_genre"),
    )


#: An artist with this share of a genre's songs is placed with a view to the balance.
LARGE_SHARE = 0.001


def split_by_group(clean: DataFrame, key: str = KEY, group: str = "artist_name", label: str = "genre") -> DataFrame:
    """Adds ``is_train`` so that all rows of a group are on one side and each label is near 80/20.

    Small groups are placed by a hash of their name, rows without a group by that of their key.
    What chance leaves uneven is evened out by the large groups: those with a thousandth of a
    label's rows or more, so at most a thousand for each label, which the driver places.
    """
    own = F.coalesce(F.concat(F.lit("group "), group), F.col(key).cast("string"))
    hashed = clean.withColumn("_hashed", md5_bucket(own) < TRAIN_PERCENT)
    cells = hashed.groupBy(group, label, "_hashed").agg(F.count("*").alias("n"))
    totals = cells.groupBy(label).agg(F.sum("n").alias("n_label"))
    shares = cells.join(small_table(clean.sparkSession, totals), label)
    large = shares.where(F.col(group).isNotNull() & (F.col("n") >= LARGE_SHARE * F.col("n_label"))).select(group).distinct()
    placed = cells.join(large, group).toPandas()
    rest = cells.join(large, group, "left_anti").groupBy(label).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("_hashed"), F.col("n")).otherwise(0)).alias("n_train")
    )
    sides = small_table(clean.sparkSession, _balanced(clean.sparkSession, placed, rest.toPandas(), group, label))
    known = hashed.join(sides, hashed[group] == sides["_group"], "left")
    return known.withColumn("is_train", F.coalesce("_side", "_hashed")).drop("_group", "_side", "_hashed")


def _balanced(spark, large: pd.DataFrame, rest: pd.DataFrame, group: str, label: str) -> DataFrame:
    """(_group, _side) of the large groups, each on the side that leaves the labels best balanced."""
    counts = large.pivot_table(index=group, columns=label, values="n", aggfunc="sum", fill_value=0)
    rest = rest.set_index(label).reindex(counts.columns.union(rest[label]), fill_value=0)
    counts = counts.reindex(columns=rest.index, fill_value=0)
    names = sorted(counts.index, key=lambda g: (-counts.loc[g].sum(), g))
    n = counts.loc[names].to_numpy(float).reshape(len(names), len(rest.index))
    share = TRAIN_PERCENT / 100
    total = np.maximum(n.sum(0) + rest["n"].to_numpy(float), 1)
    # How far the train side is from its share; the whole table counts like one more label.
    both = lambda x: np.append(x / total, x.sum() / total.sum())
    off = both(rest["n_train"].to_numpy(float) - share * rest["n"].to_numpy(float))
    moves = np.array([[both(-share * row), both((1 - share) * row)] for row in n]).reshape(len(names), 2, len(total) + 1)
    side = np.full(len(names), -1)
    for _ in range(20):
        before = side.copy()
        for i, move in enumerate(moves):
            if side[i] >= 0:
                off = off - move[side[i]]
            side[i] = int(((off + move) ** 2).sum(1).argmin())
            off = off + move[side[i]]
        if (side == before).all():
            break
    return spark.createDataFrame([(g, bool(s)) for g, s in zip(names, side)], "_group string, _side boolean")
