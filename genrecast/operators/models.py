"""Classifiers on TF-IDF vectors and their predictions as plain columns.

One-vs-rest gradient-boosted trees are fitted together (see ``boosting``) and applied
unrolled: every binary model adds its margin, and the class with the highest margin
wins (ties to the lowest label). This equals ``OneVsRestModel.transform`` and also
runs on streaming DataFrames. Prediction columns are named per model, so several
models are chained on one DataFrame with no join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions.vectors import vector_parts
from genrecast.operators.boosting import fit_boosted_trees
from genrecast.operators.terms import NUM_SLOTS

log = logging.getLogger("genrecast")


@dataclass(frozen=True)
class ModelParams:
    """Training settings; the defaults are the ones the ensemble is defined with."""

    gbt_rounds: int = 20
    gbt_depth: int = 5
    gbt_step: float = 0.1
    seed: int = 42
    lr_max_iter: int = 100
    lr_tol: float = 1e-6
    lr_penalty: float = 0.0
    nb_smoothing: float = 1.0
    rf_trees: int = 20
    rf_depth: int = 5
    # The random forest holds every feature of every row in memory, about 40 KB a row, and the
    # boosted trees read all rows a hundred times, so both are fitted on about so many rows; the
    # other models use all.
    tree_rows: int = 200_000


def bounded_rows(train: DataFrame, max_rows: int, key: str = "song_id", label: str = "label", least: int = 100) -> DataFrame:
    """All of ``train`` if it has up to ``max_rows`` rows, else about so many.

    Rows are chosen by a hash of ``key``, the same share of every class, but about
    ``least`` rows of a class at least, so that none is lost.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if total <= max_rows:
        return train
    shares = F.create_map(*[F.lit(float(x)) for c, n in counts.items() for x in (c, max(max_rows / total, least / n))])
    draw = F.pmod(F.xxhash64(F.lit("tree rows"), key), F.lit(1_000_000)) / 1_000_000
    chosen = train.where(draw < shares[F.col(label)])
    log.info("tree models use about %d of %d training rows", max_rows, total)
    return chosen


def fit_gbt_ovr(
    train: DataFrame,
    p: ModelParams,
    weight_col: str | None = None,
    num_classes: int | None = None,
    slots: list[list[int]] | None = None,
) -> OneVsRestModel:
    """One binary GBT per class, all grown together; with ``slots``, each on its own slots only."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=p.gbt_rounds,
        maxDepth=p.gbt_depth,
        stepSize=p.gbt_step,
        lossType="logistic",
        seed=p.seed,
    )
    train = bounded_rows(train, p.tree_rows)
    classes = num_classes or int(train.agg(F.max("label")).first()[0]) + 1
    model = OneVsRestModel(models=fit_boosted_trees(train, gbt, classes, weight_col, slots))
    model.set(model.classifier, gbt)
    return model


def fit_lr(train: DataFrame, p: ModelParams) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=p.lr_max_iter,
        tol=p.lr_tol,
        regParam=p.lr_penalty,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="multinomial",
        # Every block of rows adds up a gradient for all slots and classes; the default of 1 MB makes many small blocks.
        maxBlockSizeInMB=16.0,
    ).fit(train)


def fit_nb(train: DataFrame, p: ModelParams) -> NaiveBayesModel:
    return NaiveBayes(
        featuresCol="features", labelCol="label", smoothing=p.nb_smoothing, modelType="multinomial"
    ).fit(train)


def fit_rf(train: DataFrame, p: ModelParams):
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=p.rf_trees,
        maxDepth=p.rf_depth,
        impurity="gini",
        seed=p.seed,
    ).fit(bounded_rows(train, p.tree_rows))


def add_prediction(df: DataFrame, model, out: str, features: str = "features") -> DataFrame:
    """Adds the model's label prediction as column ``out`` (no other columns)."""
    m = model.copy()
    m.setFeaturesCol(features).setPredictionCol(out)
    if m.hasParam("rawPredictionCol"):
        m.setRawPredictionCol("")
    if m.hasParam("probabilityCol"):
        m.setProbabilityCol("")
    return m.transform(df)


def add_ovr_margins(df: DataFrame, ovr: OneVsRestModel, out: str, features: str = "features") -> DataFrame:
    """Adds the binary models' margins as the array ``out``, in label order."""
    raw_cols = []
    for i, binary in enumerate(ovr.models):
        m = binary.copy()
        raw = f"_{out}_margin{i}"
        m.setFeaturesCol(features).setPredictionCol("").setProbabilityCol("").setRawPredictionCol(raw)
        df = m.transform(df)
        raw_cols.append(raw)
    return df.withColumn(out, F.array(*[vector_to_array(F.col(c))[1] for c in raw_cols])).drop(*raw_cols)


def highest(scores: Column) -> Column:
    """The label with the highest of the ``scores``; ties go to the lowest label."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("double")


def add_ovr_prediction(df: DataFrame, ovr: OneVsRestModel, out: str, features: str = "features") -> DataFrame:
    """Adds the one-vs-rest label: argmax of the binary models' margins."""
    margins = f"_{out}_margins"
    return add_ovr_margins(df, ovr, margins, features).withColumn(out, highest(F.col(margins))).drop(margins)


def nb_likelihoods(spark: SparkSession, train: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """theta = ln((S_cj + 1) / (S_c + num_slots)) for every label c and slot j.

    S_cj sums slot j's feature values over rows of label c. Computed from the training
    vectors directly, so it can be checked against a fitted ``NaiveBayesModel``.
    """
    parts = vector_parts(F.col("features"))
    cells = (
        train.select("label", F.explode(F.arrays_zip(parts["indices"].alias("slot"), parts["values"].alias("v"))).alias("e"))
        .groupBy("label", F.col("e.slot").alias("slot"))
        .agg(F.sum("e.v").alias("s_cj"))
    )
    totals = cells.groupBy("label").agg(F.sum("s_cj").alias("s_c"))
    labels = train.select("label").distinct()
    grid = labels.select("label", F.explode(F.sequence(F.lit(0), F.lit(num_slots - 1))).alias("slot"))
    return (
        grid.join(cells, ["label", "slot"], "left")
        .join(F.broadcast(labels.join(totals, "label", "left")), "label")
        .select(
            "label",
            "slot",
            F.log((F.coalesce("s_cj", F.lit(0.0)) + 1.0) / (F.coalesce("s_c", F.lit(0.0)) + float(num_slots))).alias("theta"),
        )
    )


def lr_coefficients(spark: SparkSession, model: LogisticRegressionModel, labels: list[str]) -> DataFrame:
    """The coefficient of every (label, slot) with the label's intercept.

    The matrix is the fitted model's state (labels x slots), not data-sized.
    """
    coef = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k in range(coef.shape[0]):
        for j in range(coef.shape[1]):
            rows.append((float(k), labels[k], int(j), float(coef[k, j]), float(intercepts[k])))
    return spark.createDataFrame(
        rows, "label double, genre string, slot int, coefficient double, intercept double"
    )
