"""Tokenizer, stop words and the minimum-length rule on hand-made edge cases."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from genrecast.functions.text import english_stop_words, is_scorable, trimmed_length
from genrecast.operators import terms


def test_stop_list_is_sparks_english_default(spark):
    words = english_stop_words()
    assert len(words) == 181
    assert words == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_edge_cases(spark):
    cases = [
        ("A  b ", ["a", "", "b"]),
        ("", [""]),
        (" x\ty", ["", "x", "y"]),
        ("a\n\n", ["a"]),
        (" ", []),
        ("no break", ["no break"]),
        ("Line\r\nTwo", ["line", "", "two"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "song_id long, lyrics string")
    got = {r.song_id: r.tokens for r in terms.tokenize(df).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_stop_words_ignore_case_and_keep_empty(spark):
    df = spark.createDataFrame([(1, "The THE don't  song")], "song_id long, lyrics string")
    row = terms.with_terms(df).first()
    assert row.terms == ["", "song"]


def test_minimum_length_rule(spark):
    # Made-up request texts around the 10-character threshold.
    rows = [
        (1, "123456789"),
        (2, "1234567890"),
        (3, "  123456789 \n"),
        (4, None),
        (5, ""),
        (6, " \t　 "),
        (7, "12345 7890"),
    ]
    df = spark.createDataFrame(rows, "id long, lyrics string")
    got = {
        r.id: (r.n, r.ok)
        for r in df.select("id", trimmed_length(F.col("lyrics")).alias("n"), is_scorable(F.col("lyrics")).alias("ok")).collect()
    }
    assert got == {
        1: (9, False),
        2: (10, True),
        3: (9, False),
        4: (None, False),
        5: (0, False),
        6: (0, False),
        7: (10, True),
    }


def test_trimmed_length_is_linear_on_long_blank_runs(spark):
    text = " " * 200_000 + "x" + " " * 200_000
    df = spark.createDataFrame([(text,)], "lyrics string")
    assert df.select(trimmed_length(F.col("lyrics"))).first()[0] == 1
