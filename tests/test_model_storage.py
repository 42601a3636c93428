"""Saved ensembles keep to MLlib's format."""

from __future__ import annotations

from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.linalg import Vectors

from genrecast.operators.models import ModelParams, fit_gbt_ovr
from genrecast.sources import artifacts


def test_saved_trees_are_those_that_mllib_reads(spark, tmp_path):
    rows = [(i, float(i % 2), Vectors.sparse(4, {i % 2: 1.0, 2 + i % 3 // 2: 2.0})) for i in range(40)]
    songs = spark.createDataFrame(rows, ["song_id", "label", "features"])
    model = fit_gbt_ovr(songs, ModelParams(gbt_rounds=2, gbt_depth=2))
    for _ in range(2):  # the second one takes the place of the first
        artifacts.save(model, str(tmp_path), "gbt")
    read, plain = artifacts.load(str(tmp_path), "gbt"), OneVsRestModel.load(f"{tmp_path}/gbt")
    trees = lambda m: [b.toDebugString for b in m.models]
    assert trees(read) == trees(plain) == trees(model) and read.uid == plain.uid == model.uid
    assert read.getClassifier().getMaxIter() == plain.getClassifier().getMaxIter() == 2
