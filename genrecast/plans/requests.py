"""Queries over incoming scoring requests: dedupe, validate, featurize, score.

Scoring loads the saved feature stages and models from storage (fitting them first
if this session has not), so the scoring path never runs training code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genrecast.functions.text import is_scorable
from genrecast.operators import drift
from genrecast.operators import requests as req
from genrecast.operators.explanations import telling_terms
from genrecast.operators.features import as_arrays
from genrecast.operators.scoring import add_genre, answers, response_json, score_text
from genrecast.plans.songs import term_model
from genrecast.plans.training import Ensemble, trained
from genrecast.session import written
from genrecast.sources.tables import read_requests, read_songs, table_path


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "scoring_requests"))


def first_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.first_arrivals(requests(spark, data_dir))


_LOADED: dict[str, Ensemble] = {}


def saved_ensemble(spark: SparkSession, data_dir: str) -> Ensemble:
    """The ensemble trained on ``data_dir``'s songs, read back from where it was saved.

    Reading the stored models is done once per saved location and session.
    """
    t = trained(spark, data_dir)
    t.ensemble()
    key = f"{spark.sparkContext.applicationId}:{t.root}"
    if key not in _LOADED:
        _LOADED[key] = Ensemble.load(t.root)
    return _LOADED[key]


def score_texts(spark: SparkSession, ensemble: Ensemble, texts: list[str]) -> DataFrame:
    """Answers for lyrics given in memory (e.g. one form submission), one row per text.

    Texts failing the length rule get the error message, as scoring requests do.
    """
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id long, lyrics string")
    return answers(req.with_error(df), ensemble.text_model, ensemble.gbt, ensemble.lr, ensemble.nb, ensemble.labels)


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_requests(spark, data_dir).select(
        "request_id", "client_id", "channel", "sent_at", "first_arrived_at", "lyrics", "n_deliveries"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.validate(first_requests(spark, data_dir)).select("request_id", "trimmed_length", "is_valid")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.assign_row_ids(requests(spark, data_dir)).select("row_id", "request_id")


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of scorable requests through the fitted text stages (no label)."""
    ens = saved_ensemble(spark, data_dir)
    valid = first_requests(spark, data_dir).where(is_scorable(F.col("lyrics")))
    return as_arrays(ens.text_model.transform(valid.select("request_id", "lyrics"))).select(
        "request_id", "feature_indices", "feature_values"
    )


def score_songs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted genre of every scorable request, from the saved stages and models."""
    ens = saved_ensemble(spark, data_dir)
    valid = first_requests(spark, data_dir).where(is_scorable(F.col("lyrics")))
    scored = score_text(valid.select("request_id", "lyrics"), ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    return scored.select("request_id", "genre_prediction")


def explain_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each scorable request that speak most for its predicted genre."""
    ens = saved_ensemble(spark, data_dir)
    valid = first_requests(spark, data_dir).where(is_scorable(F.col("lyrics"))).select("request_id", "lyrics")
    scored = score_text(valid, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    predicted = written(scored.select("request_id", "lyrics", "genre_prediction"), "answered-requests")
    return telling_terms(predicted, term_model(spark, data_dir).terms)


def score_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw song table, every row, with the genre that the saved ensemble gives its lyrics."""
    ens = saved_ensemble(spark, data_dir)
    table = read_songs(spark, table_path(data_dir, "songs"))
    return add_genre(table, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = saved_ensemble(spark, data_dir)
    judged = req.with_error(first_requests(spark, data_dir))
    return answers(judged, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)


def score_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_json(classify_requests(spark, data_dir))


def request_channel_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and rejections per channel (null channel kept as its own row).

    Shows which senders send lyrics too short to score; one partial aggregation.
    """
    judged = req.validate(first_requests(spark, data_dir))
    return judged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("n_rejected"),
        F.avg((~F.col("is_valid")).cast("double")).alias("reject_share"),
    )


def _dated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, day (of sent_at) and genre_prediction of every scorable request."""
    ens = saved_ensemble(spark, data_dir)
    valid = first_requests(spark, data_dir).where(is_scorable(F.col("lyrics")))
    dated = valid.select("request_id", F.to_date("sent_at").alias("day"), "lyrics")
    scored = score_text(dated, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    return scored.select("request_id", "day", "genre_prediction")


def genre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted genre among the scored requests of each day of sent_at.

    Watches the scored traffic move away from the training mix. The share window runs
    over the aggregated (day, genre) rows, at most one per genre per day.
    """
    scored = _dated_predictions(spark, data_dir)
    per_day = scored.groupBy("day", "genre_prediction").agg(F.count(F.lit(1)).alias("n"))
    return per_day.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


RETRAIN_DISTANCE = 0.1


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the predicted genres are far from the training mix."""
    train = trained(spark, data_dir).prep.train
    return drift.distance_from_mix(_dated_predictions(spark, data_dir), train, RETRAIN_DISTANCE)


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many predictions agree with the genre that people confirmed later."""
    feedback = spark.read.parquet(table_path(data_dir, "genre_feedback"))
    return drift.confirmed_accuracy(_dated_predictions(spark, data_dir), feedback)
