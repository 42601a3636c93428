"""Multinomial naive Bayes over exact terms: a classifier every number of which can be checked.

Fitted on (key, class, term, count) rows of the training documents, applied to test
documents. With n_cw the count of term w in class c, t_c the terms of class c, V the
training vocabulary, N documents and K classes:

    score_c(d) = ln((rows_c + 1) / (N + K)) + sum_w n_dw * ln((n_cw + 1) / (t_c + V))

over the test document's terms seen in training. Since ln(0 + 1) = 0, the sum splits
into a per-class part and a part over (term, class) pairs that occur in training:

    score_c(d) = prior_c - L_d * ln(t_c + V) + sum_w n_dw * ln(n_cw + 1)

so only seen pairs are joined, never the dense class x vocabulary grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.session import written

KEY = "song_id"
LABEL = "genre"


@dataclass
class TermBayesModel:
    terms: DataFrame  # term, counts: (genre, log_count = ln(n_cw + 1)) of each class that has it
    classes: list[tuple[str, float, float]]  # (genre, log prior, ln(t_c + V)) ordered by genre


def fit(train_tf: DataFrame, train: DataFrame, key: str = KEY, label: str = LABEL) -> TermBayesModel:
    """Fit on (key, label, term, tf) rows and the (key, label) rows of the training documents.

    The counts are written once, one row per term, as both the class totals and prediction
    read them; the per-class table (K rows) and the vocabulary size are the only values
    brought to the driver.
    """
    class_terms = train_tf.groupBy("term", F.col(label).alias("c")).agg(F.sum("tf").alias("n_cw"))
    terms = written(class_terms.groupBy("term").agg(F.collect_list(F.struct("c", "n_cw")).alias("counts")), "class-terms")
    rows = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows_c"))
    tokens = terms.select(F.inline("counts")).groupBy(F.col("c").alias(label)).agg(F.sum("n_cw").alias("t_c"))
    per_class = rows.join(tokens, label, "left").collect()
    v = terms.count()
    n = sum(r["rows_c"] for r in per_class)
    k = len(per_class)
    classes = sorted(
        (r[label], math.log((r["rows_c"] + 1.0) / (n + k)), math.log((r["t_c"] or 0) + float(v)))
        for r in per_class
    )
    return TermBayesModel(terms, classes)


def predict(model: TermBayesModel, test_tf: DataFrame, test_docs: DataFrame, key: str = KEY) -> DataFrame:
    """(key, prediction) for each row of ``test_docs``, from its (key, term, tf) rows.

    The argmax takes the highest score; equal scores go to the smallest class name.
    """
    return class_scores(model, test_tf, test_docs, key).select(key, F.array_min("scores")["c"].alias("prediction"))


def class_scores(model: TermBayesModel, test_tf: DataFrame, test_docs: DataFrame, key: str = KEY) -> DataFrame:
    """(key, scores) for each row of ``test_docs``: its negated score ``neg`` for every class ``c``.

    A document without any known term is scored by the priors alone.
    """
    genres = [g for g, _, _ in model.classes]
    log_count = lambda g: F.log1p(F.coalesce(F.get(F.filter("counts", lambda x: x["c"] == g), F.lit(0))["n_cw"], F.lit(0)))
    weights = model.terms.select("term", F.array(*[log_count(g) for g in genres]).cast("array<double>").alias("w"))
    # One sum for each class in a single row per document. The rows are dealt out by document first: the
    # terms of a task are found in nearly all documents, and it would hold sums for every one of them.
    sums = (
        test_tf.join(weights, "term")
        .repartition(key)
        .groupBy(key)
        .agg(F.sum("tf").alias("L"), *[F.sum(F.col("tf") * F.get("w", F.lit(i))).alias(f"s{i}") for i in range(len(genres))])
    )
    known = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    scores = [
        F.struct((-(F.lit(prior) - known("L") * log_den + known(f"s{i}"))).alias("neg"), F.lit(g).alias("c"))
        for i, (g, prior, log_den) in enumerate(model.classes)
    ]
    listed = F.array(*scores).cast("array<struct<neg:double,c:string>>")
    return test_docs.select(key).join(sums, key, "left").select(key, listed.alias("scores"))
