"""Shows which words of a text speak most for its predicted class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrecast.operators import terms
from genrecast.operators.sizing import small_table

TERMS = 5


def telling_terms(predicted: DataFrame, class_terms: DataFrame, key: str = "request_id", count: int = TERMS) -> DataFrame:
    """(key, rank, genre_prediction, term, weight): up to ``count`` terms of each row of ``predicted``.

    ``predicted`` has the key, lyrics and genre_prediction; ``class_terms`` has a row for each
    training term with ``counts``, its occurrences ``n_cw`` in each class ``c``. A term weighs its
    occurrences in the text times the logarithm of how much more often the class has it than
    expected. Terms that speak against the class, or that training never saw, are left out.
    """
    known = class_terms.where("term != ''")
    inside = known.select(F.inline("counts")).groupBy(F.col("c").alias("genre_prediction")).agg(F.sum("n_cw").alias("n_class"))
    totals = inside.crossJoin(F.broadcast(inside.agg(F.sum("n_class").alias("n_all"))))
    own = terms.term_frequency(predicted, key, carry=("genre_prediction",)).where("term != ''")
    joined = own.join(known, "term").join(small_table(predicted.sparkSession, totals), "genre_prediction")
    in_class = F.coalesce(F.get(F.filter("counts", lambda x: x["c"] == F.col("genre_prediction")), F.lit(0))["n_cw"], F.lit(0))
    anywhere = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x["n_cw"])
    expected = anywhere * F.col("n_class") / F.col("n_all")
    weight = F.round(F.col("tf") * F.log((in_class + 1.0) / (expected + 1.0)), 6)
    order = Window.partitionBy(key).orderBy(F.col("weight").desc(), "term")
    ranked = joined.withColumn("weight", weight).where("weight > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select(key, "rank", "genre_prediction", "term", "weight")
