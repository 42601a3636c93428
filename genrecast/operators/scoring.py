"""Ensemble scoring: three models chained on one DataFrame, voted, decoded.

No joins: each model appends its own prediction column to the same rows, so scoring
is a narrow, shuffle-free stage after the feature stages.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.functions.text import REJECT_MESSAGE
from genrecast.functions.vote import majority_of_three
from genrecast.operators.features import decode
from genrecast.operators.models import add_ovr_prediction, add_prediction

VOTE_COLUMNS = ("gbt_pred", "lr_pred", "nb_pred")


def add_votes(featurized: DataFrame, gbt, lr, nb) -> DataFrame:
    """Adds gbt_pred, lr_pred, nb_pred and the voted ``prediction`` (lr = nb -> lr, else gbt)."""
    df = add_ovr_prediction(featurized, gbt, "gbt_pred")
    df = add_prediction(df, lr, "lr_pred")
    df = add_prediction(df, nb, "nb_pred")
    return df.withColumn("prediction", majority_of_three(F.col("gbt_pred"), F.col("lr_pred"), F.col("nb_pred")))


def score_text(df: DataFrame, text_model: PipelineModel, gbt, lr, nb, labels: list[str]) -> DataFrame:
    """Features, three votes, the vote and the decoded genres of each row."""
    voted = add_votes(text_model.transform(df), gbt, lr, nb)
    return voted.select(
        *df.columns,
        *VOTE_COLUMNS,
        "prediction",
        decode(labels, F.col("prediction")).alias("genre_prediction"),
        decode(labels, F.col("gbt_pred")).alias("gbt_genre"),
        decode(labels, F.col("lr_pred")).alias("lr_genre"),
        decode(labels, F.col("nb_pred")).alias("nb_genre"),
    )


def add_genre(table: DataFrame, text_model: PipelineModel, gbt, lr, nb, labels: list[str]) -> DataFrame:
    """Every row of ``table`` with its columns as they are, and ``genre_prediction`` for its lyrics.

    Only a column named lyrics is needed. Null lyrics have no prediction; any others do, however
    short. The row travels in a column of its own, so none of its names can clash.
    """
    if "lyrics" not in table.columns:
        raise ValueError(f"the table has no column lyrics, only {', '.join(table.columns) or 'none at all'}")
    if "genre_prediction" in table.columns:
        raise ValueError("the table has a column genre_prediction already")
    rows = table.select(F.struct("*").alias("row"), F.coalesce("lyrics", F.lit("")).alias("lyrics"))
    scored = score_text(rows, text_model, gbt, lr, nb, labels)
    return scored.select("row.*", F.when(F.col("row.lyrics").isNotNull(), F.col("genre_prediction")).alias("genre_prediction"))


def answers(
    judged: DataFrame, text_model: PipelineModel, gbt, lr, nb, labels: list[str], key: str = "request_id"
) -> DataFrame:
    """Per request: the ensemble and per-model genres, or the rejection message.

    ``judged`` holds every request with its ``error`` (null when accepted). All rows
    go through the same narrow scoring stage (null lyrics featurised as empty text)
    and the genres of rejected rows are nulled, so no join is needed.
    """
    safe = judged.select(key, "error", F.coalesce(F.col("lyrics"), F.lit("")).alias("lyrics"))
    scored = score_text(safe, text_model, gbt, lr, nb, labels)
    ok = F.col("error").isNull()
    return scored.select(
        key,
        F.when(ok, F.col("genre_prediction")).alias("ensemble_prediction"),
        F.when(ok, F.col("gbt_genre")).alias("gradient_boosted_trees"),
        F.when(ok, F.col("lr_genre")).alias("logistic_regression"),
        F.when(ok, F.col("nb_genre")).alias("naive_bayes"),
        "error",
    )


def response_text() -> Column:
    """The JSON response of an answer: genres with per-model votes, or an error."""
    votes = F.struct("gradient_boosted_trees", "logistic_regression", "naive_bayes").alias("individual_predictions")
    ok = F.to_json(F.struct(F.col("ensemble_prediction"), votes))
    return F.when(F.col("error").isNull(), ok).otherwise(F.to_json(F.struct(F.lit(REJECT_MESSAGE).alias("error"))))


def response_json(answered: DataFrame, key: str = "request_id") -> DataFrame:
    """The key and JSON response of each answer."""
    return answered.select(key, response_text().alias("response"))
