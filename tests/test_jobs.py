"""The command-line jobs end to end: prepare -> train -> score, from a CSV song file."""

from __future__ import annotations

import json

import pytest

from genrecast.operators.scoring import add_genre
from genrecast.plans import jobs, modeling, requests
from genrecast.sources.tables import read_songs


def test_any_table_with_lyrics_is_scored(spark, sf_small):
    """The rows are made up; several of their columns have names that the models use too."""
    ens = requests.saved_ensemble(spark, sf_small)
    parts = (ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    rows = [("love in the night", 1, "x", "pop"), ("love in the night", 2, None, "folk"), (None, 3, "y", None), ("", 4, "z", None)]
    table = spark.createDataFrame(rows, "lyrics string, label int, features string, `a.b` string")
    found = add_genre(table, *parts)
    assert found.columns == ["lyrics", "label", "features", "a.b", "genre_prediction"]
    got = found.collect()
    assert [tuple(r)[:4] for r in got] == rows
    assert got[0][4] == got[1][4] in ens.labels and got[2][4] is None and got[3][4] in ens.labels
    for wrong in (table.drop("lyrics"), found):
        with pytest.raises(ValueError):
            add_genre(wrong, *parts)
    known = {r.song_id: r.genre_prediction for r in modeling.train_ensemble(spark, sf_small).collect()}
    scored = requests.score_any_table(spark, sf_small).collect()
    assert all(r.genre_prediction == known[r.song_id] for r in scored if r.song_id in known)
