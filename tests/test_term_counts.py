"""Term counts of single documents, and training vectors that are held once."""

from __future__ import annotations

from genrecast.operators import term_bayes
from genrecast.operators.terms import term_frequency
from genrecast.plans.training import trained


def test_counts_of_unique_documents_need_no_aggregate(spark):
    """The lyrics are made up: repeated terms, empty ones, stop words only, and none."""
    rows = [(1, "river  moon river"), (2, "the and"), (3, ""), (4, " x X \tx"), (5, "é é z")]
    docs = spark.createDataFrame(rows, "song_id long, lyrics string")
    found = term_frequency(docs, unique=True)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, term_frequency(docs).collect()))
    assert found.schema["tf"].dataType == term_frequency(docs).schema["tf"].dataType
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_training_vectors_are_not_cached_twice(spark, sf_small):
    assert not trained(spark, sf_small).train_vectors.storageLevel.useMemory


def test_scores_are_added_up_where_all_terms_of_a_document_are(spark):
    # Lyrics made up for the test.
    songs = spark.createDataFrame([(1, "pop", "shine love"), (2, "rock", "loud guitar")], "song_id long, genre string, lyrics string")
    counts = term_frequency(songs, carry=("genre",))
    scores = term_bayes.class_scores(term_bayes.fit(counts, songs), counts.drop("genre"), songs)
    steps = scores._jdf.queryExecution().sparkPlan().toString().split("\n")
    join = next(i for i, s in enumerate(steps) if "Join" in s and "term" in s)
    above = [s for s in steps[:join] if "Aggregate" in s or "Exchange" in s]
    assert "Exchange" in above[-1]  # no sums before the rows are dealt out by document
