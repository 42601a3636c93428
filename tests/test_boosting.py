"""Trees grown for all classes together, against MLlib's own on made-up word weights."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from genrecast.operators import boosting
from genrecast.operators.boosting import Bins, Block, Split, fit_boosted_trees


def _rows(spark):
    draw = random.Random(3)
    rows = []
    for i in range(300):
        label = i % 3
        slots = {draw.randrange(40) for _ in range(6)} | ({50 + label} if draw.random() < 0.7 else set())
        rows.append((i, float(label), Vectors.sparse(60, {s: float(draw.randint(1, 3)) for s in slots})))
    return spark.createDataFrame(rows, ["song_id", "label", "features"])


def _shape(model) -> list[str]:
    return [t.toDebugString.split("\n", 1)[1] for t in model.trees]


def test_first_trees_equal_mllib(spark):
    rows, gbt = _rows(spark), GBTClassifier(maxIter=3, maxDepth=2, seed=42)
    models = fit_boosted_trees(rows, gbt, 3)
    for label, model in enumerate(models):
        plain = gbt.fit(rows.withColumn("label", (F.col("label") == label).cast("double")))
        assert _shape(model)[0] == _shape(plain)[0] and model.treeWeights == plain.treeWeights


def test_trees_do_not_depend_on_partitions_and_keep_to_their_slots(spark):
    rows, gbt = _rows(spark), GBTClassifier(maxIter=3, maxDepth=3, seed=42)
    one, two = (fit_boosted_trees(r, gbt, 3) for r in (rows.coalesce(1), rows.repartition(7)))
    assert [_shape(m) for m in one] == [_shape(m) for m in two]
    few = fit_boosted_trees(rows, gbt, 3, slots=[[50, 3], [], [52]])
    assert set(few[0].featureImportances.indices) <= {3, 50} and set(few[2].featureImportances.indices) == {52}
    assert few[1].totalNumNodes == 3


def test_only_the_lighter_side_of_a_node_is_added_up():
    bins = Bins(np.array([0, 1]), np.ones(2), np.full(2, 0.5), np.array([1, 2]))
    # Rows 0 to 3 have slot 1, row 0 also slot 0; every row is in the last bin.
    block = Block(
        np.array([0, 0, 1, 1]), np.ones(4), np.array([0, 1, 5, 9]), np.array([0, 0, 1, 2, 3, 0, 1, 2, 3]),
        np.array([0, 3, 5, 7, 9]), np.array([0, 1, 2, 1, 2, 1, 2, 1, 2]), np.zeros((1, 4)),
    )
    first, second = boosting._sums(block, [{}, {}], [[1], [1]], False, bins)
    assert first[1][1] is second[1][1]  # the weights of all rows are added up once for all classes
    whole = dict(boosting._complete(boosting._sums(block, [{}], [[1]], False, bins), [[1]], bins))
    tree = {1: Split(4, 0, 0, 0.1), 2: Split(3, -1), 3: Split(1, 1)}
    lighter = list(boosting._sums(block, [tree], [[3]], False, bins))
    assert len(lighter[0][1][0]) == 3  # the bins of row 0 alone
    (_, both), = boosting._complete([*whole.items(), *lighter], [[3]], bins)
    assert both[3].tolist() == [[1, 1, 1], [1, 1, 1]] and both[2].tolist() == [[0, 3, 3], [0, -1, -1]]


def test_tree_tasks_do_not_import_mllib():
    code = "import sys, genrecast.operators.tree_blocks; print('pyspark.ml' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split() == ["False"]
