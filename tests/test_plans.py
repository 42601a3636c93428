"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genrecast.operators import cleaning, profiling, splitting, term_bayes, terms
from genrecast.plans import songs
from genrecast.session import written


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_clean_pushes_null_checks_into_scan_and_hashes(spark, sf_small):
    plan = _optimized(songs.clean(spark, sf_small))
    assert "PushedFilters: [IsNotNull(lyrics), IsNotNull(genre)]" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_top_terms_limits_each_genre_before_the_shuffle(spark, sf_small):
    plan = _optimized(songs.top_terms_per_genre(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2


def test_class_weights_join_is_broadcast(spark, sf_small):
    train = songs.train(spark, sf_small)
    plan = _optimized(profiling.attach_class_weights(train))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_projection_reaches_the_scan(spark, sf_small):
    plan = _optimized(cleaning.select_lyrics_genre(songs.songs(spark, sf_small)))
    assert "ReadSchema: struct<genre:string,lyrics:string>" in plan


def test_document_frequency_shuffles_once(spark, sf_small):
    plan = _plan(songs.document_frequency(spark, sf_small).coalesce(1))
    assert plan.count("Exchange") == 1


def test_ids_are_split_without_their_lyrics(spark, sf_small):
    for query in (songs.split_counts, songs.hash_split_songs):
        exchange = [x for x in _optimized(query(spark, sf_small)).split("\n") if "HashAggregate" in x]
        assert exchange and not any("lyrics" in x for x in exchange)


@pytest.fixture()
def low_skew_limits(spark):
    """Makes Spark treat the small partitions of a test as a cluster's large ones."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _one_hot_word(spark):
    """Made-up songs, 9 of 10 with the same single word."""
    word = F.when(F.col("id") % 10 > 0, "la").otherwise(F.concat(F.lit("w"), F.col("id") % 500))
    songs = spark.range(0, 20_000, 1, 8).select(F.col("id").alias("song_id"), F.lit("pop").alias("genre"), word.alias("lyrics"))
    return songs.withColumn("is_train", F.col("song_id") % 4 == 0)


def test_hot_terms_and_lyrics_are_split(spark, low_skew_limits):
    table = written(_one_hot_word(spark), "hot-songs")
    train, test = table.where("is_train"), table.where("not is_train")
    idf = written(terms.idf_weights(terms.document_frequency(train), train.count()), "hot-idf")
    model = term_bayes.fit(terms.term_frequency(train, carry=("genre",)), train)
    results = {
        "tfidf": terms.tfidf_terms(terms.term_frequency(test), idf),
        "leakage": splitting.split_leakage(table, written(splitting.train_lyrics(table), "hot-lyrics")),
        "bayes": term_bayes.predict(model, terms.term_frequency(test), test),
    }
    known = {r.lyrics for r in train.select("lyrics").distinct().collect()}
    expected = test.where(F.col("lyrics").isin(list(known))).count()
    for name, df in results.items():
        assert len(df.collect()) == (test.count() if name == "bayes" else expected)
        assert "skew=true" in _plan(df), name
