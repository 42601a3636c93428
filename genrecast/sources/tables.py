"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.sources import schemas
from genrecast.sources.delimited import read_delimited


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_songs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw song records, typed by the declared schema (no inference pass).

    ``fmt`` is "parquet" or "csv": a header line naming at least genre and lyrics, in any
    order and among any others, and multi-line quoted fields. A file without song_id gets
    one from each record's content, so that repeated records share it.
    """
    if fmt == "csv":
        songs = read_delimited(spark, path, schemas.SONGS, required=("genre", "lyrics"))
        content = [c for c in songs.columns if c != "song_id"]
        # A null keeps its place in the hash, which would skip it otherwise.
        parts = [x for c in content for x in (F.col(c).isNull(), F.col(c))]
        return songs.withColumn("song_id", F.coalesce("song_id", F.xxhash64(*parts)))
    return spark.read.schema(schemas.SONGS).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scoring requests as received, retries and repeats included."""
    return spark.read.schema(schemas.SCORING_REQUESTS).parquet(path)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """The class catalog: one row per canonical genre."""
    return spark.read.schema(schemas.GENRES).parquet(path)
