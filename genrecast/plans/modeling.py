"""Queries over fitted features and models: vectors, predictions, votes, F1.

Models are fitted once per dataset and session (see ``plans.training``) and every
query reuses them; test rows whose genre never occurs in train are left out.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.functions.split import md5_bucket
from genrecast.operators import certainty, confidence, slots
from genrecast.operators.evaluation import weighted_f1
from genrecast.operators.features import as_arrays, decode
from genrecast.operators.models import (
    ModelParams,
    add_ovr_prediction,
    add_prediction,
    fit_gbt_ovr,
    lr_coefficients as _lr_coefficients,
    nb_likelihoods as _nb_likelihoods,
)
from genrecast.operators.sampling import union_all
from genrecast.plans.training import Ensemble, log_vote_f1, trained
from genrecast.session import fresh_dir, written
from genrecast.sources import artifacts

log = logging.getLogger("genrecast")


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature stages on train; each train row's label and vector."""
    t = trained(spark, data_dir)
    return as_arrays(t.train_vectors).select("song_id", "label", "feature_indices", "feature_values")


def featurize_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained(spark, data_dir)
    return as_arrays(t.test_vectors()).select("song_id", "label", "feature_indices", "feature_values")


def nb_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nb_likelihoods(spark, trained(spark, data_dir).train_vectors)


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    t = trained(spark, data_dir)
    vectors = t.test_vectors()
    model = getattr(t, name)
    if name == "gbt":
        out = add_ovr_prediction(vectors, model, "prediction")
    else:
        out = add_prediction(vectors, model, "prediction")
    return out


def predict_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained(spark, data_dir)
    return _single_model(spark, data_dir, "nb").select(
        "song_id", "label", "prediction", decode(t.labels, F.col("prediction")).alias("genre_prediction")
    )


def predict_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "lr").select("song_id", "label", "prediction")


def predict_gbt_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "gbt").select("song_id", "label", "prediction")


def predict_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "rf").select("song_id", "label", "prediction")


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained(spark, data_dir)
    return _lr_coefficients(spark, t.lr, t.labels)


def _ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained(spark, data_dir)
    ens = t.ensemble()
    return ens.predict(t.test_vectors()).withColumn("genre_prediction", decode(ens.labels, F.col("prediction")))


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three models; test rows with each model's vote and the majority."""
    log.info("test rows left out for a genre unseen in train: %d", trained(spark, data_dir).unseen_test_rows())
    pred = _ensemble_predictions(spark, data_dir).select(
        "song_id", "label", "gbt_pred", "lr_pred", "nb_pred", "prediction", "genre_prediction"
    )
    log_vote_f1(pred)
    return pred


def ensemble_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _ensemble_predictions(spark, data_dir)
    return weighted_f1(pred, "label", "prediction").select(F.col("n_rows").alias("n_test"), "f1")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 of lr, nb, rf, gbt and the vote; every model fitted once."""
    t = trained(spark, data_dir)
    t.fit("gbt", "lr", "nb", "rf")
    df = t.ensemble().predict(t.test_vectors())
    columns = {"lr": "lr_pred", "nb": "nb_pred", "rf": "rf_pred", "gbt": "gbt_pred", "vote": "prediction"}
    df = written(add_prediction(df, t.rf, "rf_pred").select("label", *columns.values()), "compared-predictions")
    return union_all([weighted_f1(df, "label", c).select(F.lit(m).alias("model"), "f1") for m, c in columns.items()])


def f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1 of each compared model and its lead over the vote, with 95 % intervals."""
    t = trained(spark, data_dir)
    t.fit("gbt", "lr", "nb", "rf")
    df = add_prediction(t.ensemble().predict(t.test_vectors()), t.rf, "rf_pred")
    columns = {"lr": "lr_pred", "nb": "nb_pred", "rf": "rf_pred", "gbt": "gbt_pred", "vote": "prediction"}
    named = df.select("genre", *[decode(t.labels, F.col(c)).alias(m) for m, c in columns.items()])
    return certainty.f1_intervals(certainty.count_outcomes(named, {m: m for m in columns}))


def answer_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote on each test song with the probability that it is right.

    The songs are halved by their split bucket, and each half is judged by a rule fitted on the
    other. The rule fitted on both is saved with the ensemble, for requests.
    """
    t = trained(spark, data_dir)
    ens = t.ensemble()
    voted = confidence.add_evidence(t.test_vectors(), ens.gbt, ens.lr, ens.nb)
    judged = written(
        voted.select(
            "song_id",
            "genre",
            decode(t.labels, F.col("prediction")).alias("genre_prediction"),
            "evidence",
            (F.col("prediction") == F.col("label")).cast("double").alias("right"),
            (md5_bucket(F.col("song_id")) % 2).alias("half"),
        ),
        "judged-songs",
    )
    artifacts.save(confidence.fit_confidence(judged), t.root, "confidence")
    halves = [judged.where(F.col("half") == i) for i in (0, 1)]
    rules = [confidence.fit_confidence(h) for h in halves]
    parts = [confidence.add_confidence(h, other) for h, other in zip(halves, reversed(rules))]
    return union_all(parts).select("song_id", "genre", "genre_prediction", "confidence")


def select_tree_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slots that tell each genre apart, and its F1 by trees on all slots and on these only."""
    t = trained(spark, data_dir)
    chosen = written(slots.best_slots(t.train_vectors), "best-slots")
    by_label = {r["label"]: r["slots"] for r in chosen.collect()}
    t.gbt  # fitted first, so that the times below are of the trees alone
    began = time.monotonic()
    own = [by_label[float(i)] for i in range(len(t.labels))]
    trees = fit_gbt_ovr(t.train_vectors, t.params, num_classes=len(own), slots=own)
    seconds = time.monotonic() - began
    artifacts.save(trees, t.root, f"sliced_trees-{uuid.uuid4().hex}")
    both = add_ovr_prediction(add_ovr_prediction(t.test_vectors(), t.gbt, "all"), trees, "best").select("label", "all", "best")
    both = written(both, "sliced-predictions")
    for name, took in (("all", t.seconds.get("gbt", 0.0)), ("best", seconds)):
        f1 = weighted_f1(both, "label", name).first()["f1"]
        log.info("trees on %s slots: weighted F1 %.4f, fitted in %.0f s", name, f1 or 0.0, took)
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("g")) for s in ("label", "all", "best")]))
    hits = F.struct((F.col("label") == F.col("all")).alias("all"), (F.col("label") == F.col("best")).alias("best"))
    seen = both.select(hits.alias("hit"), sides.alias("s")).groupBy(F.col("s.g").alias("label")).agg(
        *[F.count(F.when(F.col("s.side") == s, 1)).alias(f"n_{s}") for s in ("label", "all", "best")],
        *[F.count(F.when((F.col("s.side") == "label") & F.col(f"hit.{s}"), 1)).alias(f"tp_{s}") for s in ("all", "best")],
    )
    f1 = lambda s: F.try_divide(2.0 * F.col(f"tp_{s}"), F.col("n_label") + F.col(f"n_{s}")).alias(f"f1_{s}")
    genre = decode(t.labels, F.col("label")).alias("genre")
    return chosen.join(seen, "label", "left").select(genre, "slots", f1("all"), f1("best"))


def save_load_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows with the fitted objects and with copies read back from storage."""
    t = trained(spark, data_dir)
    live = t.ensemble()
    copy_root = fresh_dir(spark, "saved_ensemble")
    live.save(copy_root)
    loaded = Ensemble.load(copy_root)
    cols = ("gbt_pred", "lr_pred", "nb_pred", "prediction")
    a = live.predict(live.featurize(t.prep.test)).select("song_id", *cols)
    b = loaded.predict(loaded.featurize(t.prep.test)).select("song_id", *[F.col(c).alias(f"{c}_b") for c in cols])
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"{c}_b"))
    return a.join(b, "song_id", "full").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count(F.when(changed, 1)).alias("n_changed")
    )


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the three models agree on test rows, and the vote's accuracy in each case.

    agreement is 'all_agree', 'two_agree' or 'all_differ' (where the tie rule decides).
    """
    pred = _ensemble_predictions(spark, data_dir)
    g, lr, nb = F.col("gbt_pred"), F.col("lr_pred"), F.col("nb_pred")
    agreement = (
        F.when((g == lr) & (lr == nb), "all_agree")
        .when((g == lr) | (lr == nb) | (g == nb), "two_agree")
        .otherwise("all_differ")
    )
    return pred.groupBy(agreement.alias("agreement")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("vote_accuracy"),
    )


def train_weighted_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest GBT trained with class-balancing row weights; test predictions."""
    t = trained(spark, data_dir)
    pred = add_ovr_prediction(t.test_vectors(), t.weighted_gbt, "prediction").select("song_id", "label", "prediction")
    f1 = weighted_f1(pred, "label", "prediction").first()["f1"]
    log.info("weighted F1 of class-weighted one-vs-rest GBT on test: %.4f", f1 or 0.0)
    return pred


__all__ = [
    "ModelParams",
    "answer_confidence",
    "compare_models",
    "ensemble_f1",
    "f1_intervals",
    "featurize_test",
    "fit_features",
    "lr_coefficients",
    "nb_likelihoods",
    "predict_gbt_ovr",
    "predict_lr",
    "predict_nb",
    "predict_rf",
    "save_load_parity",
    "select_tree_slots",
    "train_ensemble",
    "train_weighted_gbt",
    "vote_agreement",
]
