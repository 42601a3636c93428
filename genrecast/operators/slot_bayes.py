"""Naive Bayes over hashed slots, made from counts that can be added up.

The weight of a slot depends on how many songs have it, so it changes with every new song. The
counts below it do not: a genre's occurrences of a slot times the slot's newest weight are the
sums that the model needs. Counts of new songs are added to the old ones, and no lyrics are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.operators.features import as_arrays
from genrecast.operators.sizing import broadcast_bounded
from genrecast.operators.terms import NUM_SLOTS, hashing_tf, with_terms

#: Stands for the song itself, so that the songs of a genre are counted like its slots.
SONG = -1
MODEL = "genre string, slot int, prior double, idf double, theta double"


def _slots(songs: DataFrame) -> DataFrame:
    """``songs`` without lyrics, one row for each hashed slot with the times it occurs (``tf``)."""
    kept = [c for c in songs.columns if c != "lyrics"]
    hashed = as_arrays(hashing_tf(out="features").transform(with_terms(songs)))
    cells = F.arrays_zip(F.col("feature_indices").alias("slot"), F.col("feature_values").alias("tf"))
    song = F.array(F.struct(F.lit(SONG).alias("slot"), F.lit(1.0).alias("tf")))
    return hashed.select(*kept, F.explode(F.concat(song, cells)).alias("c")).select(*kept, "c.slot", "c.tf")


def count_slots(songs: DataFrame) -> DataFrame:
    """(genre, slot, tf, df) of songs with genre and lyrics: occurrences, and songs that have the slot."""
    cells = _slots(songs.select("genre", "lyrics"))
    return cells.groupBy("genre", "slot").agg(F.sum("tf").cast("bigint").alias("tf"), F.count("*").alias("df"))


def model_of(counts: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """prior, idf and theta of every genre and slot, from all of :func:`count_slots`."""
    per_genre = counts.where(F.col("slot") == SONG).select("genre", F.col("df").alias("rows"))
    total = per_genre.agg(F.sum("rows").alias("n"), F.count("*").alias("k"))
    cells = counts.where(F.col("slot") != SONG).select("genre", "slot", "tf")
    having = counts.where(F.col("slot") != SONG).groupBy("slot").agg(F.sum("df").alias("df"))
    grid = per_genre.crossJoin(F.broadcast(total)).select("*", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    weighted = (
        grid.join(having, "slot", "left")
        .join(cells, ["genre", "slot"], "left")
        .withColumn("idf", F.log((F.col("n") + 1) / (F.coalesce("df", F.lit(0)) + 1)))
        .withColumn("s", F.coalesce("tf", F.lit(0)) * F.col("idf"))
    )
    sums = weighted.groupBy("genre").agg(F.sum("s").alias("t"))
    return weighted.join(sums, "genre").select(
        "genre",
        "slot",
        F.log((F.col("rows") + 1) / (F.col("n") + F.col("k"))).alias("prior"),
        "idf",
        F.log((F.col("s") + 1) / (F.col("t") + slots)).alias("theta"),
    )


def predict_genre(songs: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """``key`` and genre_prediction for each row of ``songs`` with lyrics; ``key`` must be unique.

    Of genres with equal scores the first by name wins.
    """
    priors = [tuple(r) for r in model.where("slot = 0").select("genre", "prior").sort("genre").collect()]
    if not priors:
        raise ValueError("the model has no genres yet")
    weights = model.groupBy("slot").agg(F.sort_array(F.collect_list(F.struct("genre", F.col("idf") * F.col("theta")))).alias("w"))
    found = _slots(songs.select(key, "lyrics").where("lyrics is not null")).join(broadcast_bounded(weights), "slot", "left")
    part = lambda i: F.coalesce(F.sum(F.col("tf") * F.get("w", F.lit(i))["col2"]), F.lit(0.0))
    scores = found.groupBy(key).agg(F.array(*[part(i) + prior for i, (_, prior) in enumerate(priors)]).alias("scores"))
    names = F.array(*[F.lit(g) for g, _ in priors])
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return scores.select(key, F.element_at(names, best).alias("genre_prediction"))
