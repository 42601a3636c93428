"""Training vectors come from the written term counts."""

from __future__ import annotations

from genrecast.operators.models import ModelParams
from genrecast.plans.training import PREPARED_SCHEMA, Prepared, Trained


def test_lyrics_are_cut_into_terms_once(spark, scratch):
    # Lyrics made up for the test.
    songs = [(1, "pop", "love love shine", True), (2, "rock", "loud guitar, loud night", True), (3, "pop", "", True), (4, "rap", "night beat", True)]
    table = spark.createDataFrame(songs, PREPARED_SCHEMA)
    fits = Trained(spark, Prepared("unused", table), ModelParams(), f"{scratch}/models")
    features = fits.features
    fits.prep = None  # from here on the lyrics are out of reach
    found = {r["song_id"]: (r["label"], r["features"]) for r in fits.train_vectors.collect()}
    wanted = features.transform(table).select("song_id", "label", "features").collect()
    assert found == {r["song_id"]: (r["label"], r["features"]) for r in wanted} and len(found) == 4
