"""Cleaning of the raw song file and checks of its records.

Repeated records carry the same ``song_id`` and identical values, so one row per
distinct record is one row per ``song_id``. Deduplicating whole rows keeps the
aggregate hash-based (grouping keys only); counting per ``song_id`` needs the key
alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.functions.text import UNICODE_SPACE, trimmed_length
from genrecast.operators.sizing import broadcast_bounded

KEY = "song_id"


def _present() -> Column:
    """Lyrics and genre both present, written as plain null checks (not ``dropna``)
    so that the Parquet scan receives them as pushed filters."""
    return F.col("lyrics").isNotNull() & F.col("genre").isNotNull()



def drop_duplicate_records(songs: DataFrame) -> DataFrame:
    """One row per distinct full record (all columns compared, nulls equal)."""
    return songs.dropDuplicates()


def select_lyrics_genre(songs: DataFrame) -> DataFrame:
    """Lyrics and genre of every row carrying both, repeats kept."""
    return songs.select("lyrics", "genre").where(_present())


def clean_songs(songs: DataFrame, key: str = KEY) -> DataFrame:
    """The training input: one row per record with lyrics and genre present.

    Records are deduplicated first (whole rows, a hash aggregate on grouping keys
    only), then projected, then rows missing lyrics or genre are dropped; the optimizer
    moves that null filter below the aggregate. Values stay exactly as stored.
    """
    return songs.dropDuplicates().select(key, "genre", "lyrics").where(_present())


def clean_ids(songs: DataFrame, key: str = KEY) -> DataFrame:
    """The keys of :func:`clean_songs`, without carrying any text through a shuffle."""
    return songs.where(_present()).select(key).distinct()


def clean_by_text(clean: DataFrame, key: str = KEY) -> DataFrame:
    """One row per distinct (lyrics, genre) pair, its lowest key and its record count."""
    return clean.groupBy("lyrics", "genre").agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("n_records")
    ).select(key, "genre", "lyrics", "n_records")


def cleaned_count(songs: DataFrame, key: str = KEY) -> DataFrame:
    """Raw rows, distinct records and clean rows, from one aggregation pass."""
    per_record = songs.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("lyrics").isNotNull() & F.col("genre").isNotNull()).alias("usable"),
    )
    return per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_raw"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.count(F.when(F.col("usable"), 1)).cast("bigint").alias("n_clean"),
    )


def label_conflicts(clean: DataFrame) -> DataFrame:
    """Lyrics carried under two or more distinct genres."""
    pairs = clean.groupBy("lyrics", "genre").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("lyrics")
        .agg(
            F.sort_array(F.collect_list("genre")).alias("genres"),
            F.sum("n").cast("bigint").alias("n_records"),
            F.count(F.lit(1)).alias("n_genres"),
        )
        .where(F.col("n_genres") >= 2)
        .select("lyrics", "genres", "n_records")
    )


# Rule names in reporting order.
SONG_RULES = ("null_lyrics", "blank_lyrics", "short_lyrics", "null_genre", "unknown_genre")


def song_issues(records: DataFrame, genres: DataFrame) -> DataFrame:
    """Every record with an ``issues`` array naming the rules it breaks, in rule order."""
    catalog = broadcast_bounded(
        genres.select(F.col("genre").alias("_known_genre")).distinct()
    )
    tagged = records.join(catalog, records["genre"] == catalog["_known_genre"], "left")
    length = trimmed_length(F.col("lyrics"))
    checks = [
        F.when(F.col("lyrics").isNull(), F.lit("null_lyrics")),
        F.when(F.col("lyrics").isNotNull() & (length == 0), F.lit("blank_lyrics")),
        F.when(F.col("lyrics").isNotNull() & (length > 0) & (length < 10), F.lit("short_lyrics")),
        F.when(F.col("genre").isNull(), F.lit("null_genre")),
        F.when(F.col("genre").isNotNull() & F.col("_known_genre").isNull(), F.lit("unknown_genre")),
    ]
    issues = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return tagged.withColumn("issues", issues).drop("_known_genre")


def spelling(genre: Column) -> Column:
    """``genre`` in lower case, with hyphens and white space between words as one space."""
    apart = UNICODE_SPACE.replace("[", "[-", 1) + "+"
    return F.trim(F.regexp_replace(F.lower(genre), apart, " "))


def match_catalog(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """Adds ``catalog_genre``: the catalog's spelling of each song's genre, null if it has none.

    Where several catalog genres have the same letters, the one written like the song's
    wins, else the first by code point.
    """
    catalog = genres.groupBy(spelling(F.col("genre")).alias("_spelling")).agg(
        F.sort_array(F.collect_set("genre")).alias("_names")
    )
    joined = clean.join(broadcast_bounded(catalog), spelling(F.col("genre")) == F.col("_spelling"), "left")
    same = F.array_contains("_names", F.col("genre"))
    return joined.withColumn("catalog_genre", F.when(same, F.col("genre")).otherwise(F.get("_names", F.lit(0)))).drop(
        "_spelling", "_names"
    )
