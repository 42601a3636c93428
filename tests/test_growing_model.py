"""A model that grows with each delivery equals one fitted on everything at once. All songs are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from genrecast.operators.cleaning import clean_songs
from genrecast.operators.features import feature_pipeline, labels_of
from genrecast.operators.models import ModelParams, add_prediction, fit_nb
from genrecast.operators.slot_bayes import predict_genre
from genrecast.operators.splitting import hash_split, train_rows
from genrecast.plans.training import trained
from genrecast.sources.schemas import SONGS
from genrecast.streaming.growing_model import grow_naive_bayes, growing_models, start_growing


def _songs(ids, genres):
    draw = random.Random(len(ids))
    words = {"pop": "love dance night", "jazz": "blue horn night", "folk": "river hill wind"}
    text = lambda g: " ".join(draw.choices(words[g].split() + ["road", "sky"], k=12))
    return [(i, f"artist {i}", None, None, g := draw.choice(genres), text(g)) for i in ids]


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, SONGS).coalesce(1).write.mode("append").parquet(folder)


def test_deliveries_equal_a_refit(spark, scratch):
    first, second = _songs(range(60), ["pop", "jazz"]), _songs(range(60, 150), ["pop", "jazz", "folk"])
    odd = [(200, None, None, None, None, "no genre"), (201, None, None, None, "pop", None), (205, None, None, None, "pop", "")]
    landing, root = f"{scratch}/landing", f"{scratch}/models"
    _deliver(spark, first + first[:5], landing)
    start_growing(spark, landing, root).awaitTermination()
    early = growing_models(spark, root).load()
    assert {r.genre for r in early.select("genre").distinct().collect()} == {"pop", "jazz"}
    _deliver(spark, second[:40] + first[10:20], landing)  # some songs come again
    _deliver(spark, second[40:] + odd, landing)
    start_growing(spark, landing, root, max_files_per_trigger=1).awaitTermination()
    start_growing(spark, landing, root).awaitTermination()  # nothing new

    everything = spark.createDataFrame(first + second + odd, SONGS)
    train = train_rows(hash_split(clean_songs(everything)))
    features = feature_pipeline().fit(train)
    vectors = features.transform(train)
    nb = fit_nb(vectors, ModelParams())
    idf, labels, theta, pi = features.stages[-1].idf.toArray(), labels_of(features), nb.theta.toArray(), nb.pi.toArray()
    model = growing_models(spark, root).load()
    rows = model.collect()
    assert len(rows) == 3 * 10_000 == len({(r.genre, r.slot) for r in rows})
    for r in rows:
        k = labels.index(r.genre)
        assert r.idf == pytest.approx(idf[r.slot], abs=1e-12)
        assert r.theta == pytest.approx(theta[k, r.slot], abs=1e-9)
        assert r.prior == pytest.approx(pi[k], abs=1e-9)

    expected = {r.song_id: labels[int(r.p)] for r in add_prediction(vectors, nb, "p").select("song_id", "p").collect()}
    found = {r.song_id: r.genre_prediction for r in predict_genre(train, model, "song_id").collect()}
    assert found == expected


def test_model_of_the_song_table_and_of_no_songs(spark, sf_small, scratch):
    rows = {r.genre: r.prior for r in grow_naive_bayes(spark, sf_small).where("slot = 0").collect()}
    priors = {r.genre: r.n for r in trained(spark, sf_small).prep.train.groupBy("genre").agg(F.count("*").alias("n")).collect()}
    assert set(rows) == set(priors)
    assert max(rows, key=rows.get) in {g for g, n in priors.items() if n == max(priors.values())}

    _deliver(spark, [], f"{scratch}/landing")
    start_growing(spark, f"{scratch}/landing", f"{scratch}/models").awaitTermination()
    assert growing_models(spark, f"{scratch}/models").load().count() == 0
