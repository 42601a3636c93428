"""The native vote equals Counter(...).most_common(1) on every vote combination."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from genrecast.functions.vote import majority_of_three, majority_vote
from genrecast.operators.voting import combine_predictions


def test_three_way_vote_matches_counter(spark):
    triples = list(itertools.product([0.0, 1.0, 2.0, 3.0, 4.0], repeat=3))
    df = spark.createDataFrame(triples, "g double, l double, n double")
    got = df.select("g", "l", "n", majority_of_three(F.col("g"), F.col("l"), F.col("n")).alias("v")).collect()
    for r in got:
        assert r.v == Counter([r.g, r.l, r.n]).most_common(1)[0][0]
    assert len(got) == 125


def test_n_way_vote_matches_counter(spark):
    rows = list(itertools.product([0, 1, 2], repeat=5))
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = df.select("*", majority_vote(*[F.col(c) for c in "abcde"]).alias("v")).collect()
    for r in got:
        assert r.v == Counter([r.a, r.b, r.c, r.d, r.e]).most_common(1)[0][0]


def test_combine_keeps_rows_present_in_all_tables(spark):
    gbt = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 2.0)], "k long, gbt_pred double")
    lr = spark.createDataFrame([(1, 1.0), (2, 1.0)], "k long, lr_pred double")
    nb = spark.createDataFrame([(1, 2.0), (2, 0.0), (3, 2.0), (4, 1.0)], "k long, nb_pred double")
    got = sorted(tuple(r) for r in combine_predictions(gbt.repartition(3), lr, nb, "k").collect())
    assert got == [(1, 0.0, 1.0, 2.0, 0.0), (2, 1.0, 1.0, 0.0, 1.0)]
