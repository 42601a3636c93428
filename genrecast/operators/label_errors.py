"""Finds rows whose class is probably wrong, by classifiers that never saw them.

Every row is judged by an exact-term naive Bayes fitted on the other folds. A class is the
likelier one if its probability reaches what rows of that class have on average.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions.split import md5_bucket
from genrecast.operators import term_bayes, terms
from genrecast.operators.sizing import small_table
from genrecast.session import written

FOLDS = 4


def class_probabilities(songs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(song_id, genre, chances) of every song: the probability ``p`` of each class ``c``.

    ``songs`` has a unique song_id, genre and lyrics. A song's own fold is left out of the counts
    that judge it. If the other folds are empty, there are no chances.
    """
    fold = md5_bucket(F.col("song_id")) % folds
    tf = written(terms.term_frequency(songs, carry=("genre",), unique=True), "song-terms")
    rows = songs.select("song_id", "genre")
    judged = []
    for k in range(folds):
        model = term_bayes.fit(tf.where(fold != k), rows.where(fold != k))
        held = rows.where(fold == k)
        judged.append(held.join(term_bayes.class_scores(model, tf.where(fold == k), held), "song_id"))
    scores = reduce(DataFrame.unionByName, judged)
    best = F.array_min("scores")["neg"]
    odds = F.transform("scores", lambda s: F.struct(s["c"].alias("c"), F.exp(best - s["neg"]).alias("p")))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x["p"])
    chances = F.transform("odds", lambda x: F.struct(x["c"].alias("c"), (x["p"] / F.col("total")).alias("p")))
    return scores.withColumn("odds", odds).withColumn("total", total).select("song_id", "genre", chances.alias("chances"))


def likely_label_errors(songs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(song_id, genre, likely_genre, probability) of songs that probably have another genre."""
    judged = written(class_probabilities(songs, folds), "class-probabilities")
    chance = lambda genre: F.coalesce(F.get(F.filter("chances", lambda x: x["c"] == genre), F.lit(0))["p"], F.lit(0.0))
    usual = judged.groupBy(F.col("genre").alias("likely_genre")).agg(F.avg(chance(F.col("genre"))).alias("threshold"))
    # Of equally likely classes the song's own comes first, then the smallest.
    order = F.transform("chances", lambda x: F.struct(-x["p"], x["c"] != F.col("genre"), x["c"].alias("c"), x["p"].alias("p")))
    best = judged.withColumn("best", F.array_min(order)).select(
        "song_id", "genre", F.col("best.c").alias("likely_genre"), F.col("best.p").alias("probability")
    )
    found = best.where("likely_genre != genre").join(small_table(songs.sparkSession, usual), "likely_genre")
    return found.where("probability >= threshold").select("song_id", "genre", "likely_genre", "probability")
