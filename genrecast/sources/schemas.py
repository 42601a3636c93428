"""Declared schemas of the input tables.

Reading with a declared schema skips any schema-guessing pass and fails fast when a
file does not carry the expected types.
"""

from pyspark.sql import types as T

SONGS = T.StructType(
    [
        T.StructField("song_id", T.LongType(), False),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("lyrics", T.StringType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("client_id", T.LongType(), False),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("lyrics", T.StringType()),
    ]
)

GENRE_FEEDBACK = T.StructType(
    [
        T.StructField("feedback_id", T.LongType(), False),
        T.StructField("request_id", T.LongType(), False),
        T.StructField("genre", T.StringType()),
        T.StructField("confirmed_at", T.TimestampNTZType(), False),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("genre", T.StringType(), False),
        T.StructField("display_name", T.StringType(), False),
        T.StructField("ui_order", T.IntegerType(), False),
        T.StructField("color", T.StringType(), False),
    ]
)

# Cleaned rows written for training and testing.
CLEAN_SONGS = T.StructType(
    [
        T.StructField("song_id", T.LongType(), False),
        T.StructField("genre", T.StringType()),
        T.StructField("lyrics", T.StringType()),
    ]
)
