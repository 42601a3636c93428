"""Fitted models against closed forms, and the scoring plan's shape (sf0.001)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from genrecast.operators import cleaning, terms
from genrecast.operators.models import add_ovr_prediction, bounded_rows, nb_likelihoods
from genrecast.operators.scoring import score_text
from genrecast.plans import modeling, requests, songs
from genrecast.plans.training import Ensemble, trained


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    return trained(spark, sf_small)


def test_slot_idf_equals_fitted_idf(spark, sf_small, fitted):
    idf = fitted.features.stages[-1].idf.toArray()
    got = {r.slot: r.idf for r in songs.slot_idf(spark, sf_small).collect()}
    assert len(got) == len(idf) == 10_000
    assert max(abs(got[j] - idf[j]) for j in range(len(idf))) < 1e-12


def test_hashed_counts_equal_feature_vectors(spark, sf_small, fitted):
    hashed = songs.hashed_term_frequency(spark, sf_small)
    from_terms = {(r.song_id, r.slot): r.tf for r in hashed.collect()}
    vecs = modeling.fit_features(spark, sf_small).collect()
    idf = fitted.features.stages[-1].idf.toArray()
    n = 0
    for r in vecs:
        assert r.feature_indices == sorted(r.feature_indices)
        for j, v in zip(r.feature_indices, r.feature_values):
            assert abs(from_terms[(r.song_id, j)] * idf[j] - v) < 1e-9
            n += 1
    assert n == len(from_terms)


def test_nb_priors_and_likelihoods_equal_model(spark, sf_small, fitted):
    nb = fitted.nb
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    got_pi = {r.label: r.pi for r in songs.nb_priors(spark, sf_small).collect()}
    assert max(abs(got_pi[float(k)] - pi[k]) for k in range(len(pi))) < 1e-9
    rows = nb_likelihoods(spark, fitted.train_vectors).collect()
    assert len(rows) == len(pi) * 10_000
    assert max(abs(r.theta - theta[int(r.label), r.slot]) for r in rows) < 1e-9
    for k in range(len(pi)):
        assert abs(sum(math.exp(t) for t in theta[k]) - 1.0) < 1e-9


def test_unrolled_one_vs_rest_equals_model_transform(spark, fitted):
    vectors = fitted.test_vectors()
    ours = add_ovr_prediction(vectors, fitted.gbt, "mine").select("song_id", "mine")
    theirs = fitted.gbt.transform(vectors).select("song_id", "prediction")
    joined = ours.join(theirs, "song_id").collect()
    assert joined and all(r.mine == r.prediction for r in joined)


def test_ensemble_laws(spark, sf_small, fitted):
    out = modeling.train_ensemble(spark, sf_small).collect()
    labels = set(float(i) for i in range(len(fitted.labels)))
    for r in out:
        assert r.prediction in labels
        assert r.prediction == (r.lr_pred if r.lr_pred == r.nb_pred else r.gbt_pred)
        assert r.genre_prediction == fitted.labels[int(r.prediction)]


def test_save_load_parity(spark, sf_small):
    r = modeling.save_load_parity(spark, sf_small).first()
    assert r.n_scored > 0 and r.n_changed == 0


def test_scoring_plan_has_no_python_and_no_shuffle(spark, sf_small, fitted):
    ens = Ensemble.load(fitted.root)
    df = requests.requests(spark, sf_small).select("request_id", F.coalesce("lyrics", F.lit("")).alias("lyrics"))
    scored = score_text(df, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_requests_answers_follow_rules(spark, sf_small):
    answered = requests.classify_requests(spark, sf_small).collect()
    valid = {r.request_id: r.is_valid for r in requests.validate_requests(spark, sf_small).collect()}
    assert len(answered) == len(valid)
    for r in answered:
        assert (r.error is None) == valid[r.request_id]
        assert (r.error is None) != (r.ensemble_prediction is None)
        if r.error is None:
            want = r.logistic_regression if r.logistic_regression == r.naive_bayes else r.gradient_boosted_trees
            assert r.ensemble_prediction == want


def test_term_naive_bayes_scores_every_known_test_row(spark, sf_small):
    pred = songs.nb_terms_predict(spark, sf_small)
    train_genres = {r.genre for r in songs.train(spark, sf_small).select("genre").distinct().collect()}
    test_known = songs.test(spark, sf_small).where(F.col("genre").isin(list(train_genres)))
    assert pred.count() == test_known.count()
    assert {r.prediction for r in pred.collect()} <= train_genres


def test_single_model_queries_equal_model_transform(spark, sf_small, fitted):
    vectors = fitted.test_vectors()
    for query, model in (
        (modeling.predict_lr, fitted.lr),
        (modeling.predict_nb, fitted.nb),
        (modeling.predict_rf, fitted.rf),
        (modeling.predict_gbt_ovr, fitted.gbt),
    ):
        want = {r.song_id: (r.label, r.prediction) for r in model.transform(vectors).collect()}
        got = {r.song_id: (r.label, r.prediction) for r in query(spark, sf_small).collect()}
        assert got == want and got


def test_naive_bayes_prediction_follows_its_formula(spark, sf_small, fitted):
    pi, theta = fitted.nb.pi.toArray(), fitted.nb.theta.toArray()
    vectors = {r.song_id: r.features.toArray() for r in fitted.test_vectors().collect()}
    for r in modeling.predict_nb(spark, sf_small).collect():
        scores = pi + theta @ vectors[r.song_id]
        assert scores[int(r.prediction)] == pytest.approx(scores.max())


def test_test_vectors_are_counts_times_idf(spark, sf_small, fitted):
    idf = fitted.features.stages[-1].idf.toArray()
    counts = {(r.song_id, r.slot): r.tf for r in terms.hashed_term_frequency(songs.test(spark, sf_small)).collect()}
    rows = modeling.featurize_test(spark, sf_small).collect()
    for r in rows:
        want = {slot: tf * idf[slot] for (song, slot), tf in counts.items() if song == r.song_id}
        assert dict(zip(r.feature_indices, r.feature_values)) == pytest.approx(want)
    assert rows


def test_vote_quality_queries_agree(spark, sf_small):
    votes = modeling.train_ensemble(spark, sf_small).collect()
    rows = modeling.vote_agreement(spark, sf_small).collect()
    right = sum(r.prediction == r.label for r in votes)
    assert sum(r.n for r in rows) == len(votes) == modeling.ensemble_f1(spark, sf_small).first()["n_test"]
    assert sum(r.n * r.vote_accuracy for r in rows) == pytest.approx(right)


def test_row_bound_of_the_tree_models(spark):
    rows = spark.range(20_000).select(F.col("id").alias("song_id"), (F.col("id") < 150).cast("double").alias("label"))
    assert bounded_rows(rows, 20_000) is rows
    one, two = (sorted(map(tuple, bounded_rows(t, 2_000).collect())) for t in (rows, rows.repartition(5)))
    assert one == two and abs(len(one) - 2_100) < 250
    assert 50 < sum(label for _, label in one) <= 150


def test_random_split_keeps_every_clean_row(spark, sf_small):
    pairs = songs.random_split_parity(spark, sf_small)
    both = cleaning.select_lyrics_genre(cleaning.drop_duplicate_records(songs.songs(spark, sf_small)))
    n_train = pairs.where("is_train").count()
    assert pairs.count() == both.count() and abs(n_train / both.count() - 0.8) < 0.1


def test_class_weights_change_the_trees(spark, sf_small, fitted):
    assert modeling.train_weighted_gbt(spark, sf_small).count() == fitted.test_vectors().count()
    trees = lambda model: [m.toDebugString.split("\n", 1)[1] for m in model.models]
    assert trees(fitted.weighted_gbt) != trees(fitted.gbt)


def test_regression_adds_up_gradients_in_large_blocks(spark, sf_small):
    assert trained(spark, sf_small).lr.getMaxBlockSizeInMB() == 16.0
