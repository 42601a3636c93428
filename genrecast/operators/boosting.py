"""Boosted trees on word weights: a binary model for each class, all grown at the same time.

A text has few of the many slots, so only the weights above 0 are held, sorted by slot. Spark
spreads the rows over the cluster. For each level of the trees every task adds up the gradients
of its rows by class, tree node and bin of weights; the sums of a class meet in one task, which
picks the best split of each node. What a slot's absence adds is the rest of the node's sum. Of
the two sides of a node only the lighter one is added up; the other has what is left of the node.

Losses, first tree, step and gain are those of MLlib's ``GBTClassifier``, and so are the models.
Gradients are rounded to multiples of 2**-20, whose sums do not depend on their order, so that the
trees do not depend on how the rows are spread.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrecast.functions.vectors import vector_parts
from genrecast.operators.tree_blocks import Bins, Block, Split, Tree, _best_splits, _complete, _pack, _step, _sums

#: Bins for the weights of a slot; with that of its absence, 32.
MAX_BINS = 31
#: Fewer rows are not worth a task of their own: a level takes less time than the start of many tasks.
_TASK_ROWS = 40_000
#: Tasks that add up the sums of all classes and pick the splits.
_SPLIT_TASKS = 4


def weight_bins(train: DataFrame) -> Bins:
    """A bin for each weight of a slot, or equally filled ones if it has more than MAX_BINS."""
    parts = vector_parts(F.col("features"))
    cell = F.explode(F.arrays_zip(parts["indices"].alias("slot"), parts["values"].alias("weight"))).alias("c")
    counts = train.select(cell).select("c.slot", "c.weight").where("weight > 0").groupBy("slot", "weight").agg(F.count("*").alias("n"))
    slot = Window.partitionBy("slot")
    upto = slot.orderBy("weight")
    ranked = counts.select(
        "*",
        (F.row_number().over(upto) - 1).alias("rank"),
        F.count("*").over(slot).alias("different"),
        F.floor((F.sum("n").over(upto) - F.col("n")) * MAX_BINS / F.sum("n").over(slot)).alias("share"),
    )
    place = F.when(F.col("different") <= MAX_BINS, F.col("rank")).otherwise(F.col("share"))
    found = ranked.groupBy("slot", place.alias("place")).agg(F.min("weight").alias("low"), F.max("weight").alias("high"))
    rows = found.sort("slot", "low").select("slot", "low", "high").toPandas()
    slots, low, high = rows["slot"].to_numpy(np.int64), rows["low"].to_numpy(float), rows["high"].to_numpy(float)
    below = np.where(np.r_[True, slots[1:] != slots[:-1]][: len(slots)], 0.0, np.r_[0.0, high][:-1])
    return Bins(slots, low, (low + below) / 2, np.searchsorted(slots, slots, side="right"))


def _grow(blocks: RDD, classes: int, depth: int, started: bool, bins: Broadcast, slots: Broadcast) -> list[Tree]:
    """The next tree of every class, level by level."""
    tasks = min(classes, _SPLIT_TASKS)
    trees: list[Tree] = [{} for _ in range(classes)]
    counted = [[1] for _ in range(classes)]
    levels: list[RDD] = []
    for level in range(depth):
        sums = blocks.flatMap(lambda b, t=trees, c=counted: _sums(b, t, c, started, bins.value)).partitionBy(tasks, int)
        # Both are dealt out by class, so that the sums of the level above stay where they are.
        parts = levels[-1].union(sums) if levels else sums
        nodes = parts.mapPartitions(lambda p, c=counted: _complete(p, c, bins.value), preservesPartitioning=True)
        if level + 1 < depth:
            levels.append(nodes.persist(StorageLevel.MEMORY_AND_DISK))
        counted = [[] for _ in range(classes)]
        for label, node, own, right in nodes.flatMap(lambda n: _best_splits(*n, bins.value, slots.value)).collect():
            trees[label][node] = own
            if right:
                left = Split(own.weight - right.weight, own.gradient - right.gradient)
                trees[label] |= {2 * node: left, 2 * node + 1: right}
                counted[label].append(2 * node + (right.weight <= left.weight))
        if not any(counted):
            break
    for nodes in levels:
        nodes.unpersist()
    return trees


def _mllib_tree(spark: SparkSession, tree: Tree, bins: Bins, features: int) -> JavaObject:
    """A tree as MLlib's model. The sums of squares, which it only reports, are not known."""
    gateway = spark.sparkContext._gateway
    ml, double = gateway.jvm.org.apache.spark.ml, gateway.jvm.double
    stats = gateway.jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    leaf, inner, cut = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit

    def node(n: int) -> JavaObject:
        s, sums = tree[n], gateway.new_array(double, 3)
        sums[0], sums[1] = float(s.weight), float(s.gradient)
        known = stats(sums, int(s.weight))
        if s.bin < 0:
            return leaf(float(s.value), 0.0, known)
        split = cut(int(bins.slot[s.bin]), float(bins.threshold[s.bin]))
        return inner(float(s.value), 0.0, s.gain, node(2 * n), node(2 * n + 1), split, known)

    return ml.regression.DecisionTreeRegressionModel(node(1), features)


def _mllib_model(spark: SparkSession, trees: list[JavaObject], gbt: GBTClassifier, features: int) -> GBTClassificationModel:
    """MLlib's model of one class from its trees."""
    gateway = spark.sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    models = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        models[i], weights[i] = tree, gbt.getStepSize() if i else 1.0
    uid = f"{gbt.uid}_{uuid.uuid4().hex[:12]}"
    return gbt._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(uid, models, weights, features, 2)))


def _blocks(rows: DataFrame, bins: Broadcast, classes: int) -> RDD[Block]:
    """The rows as an RDD of blocks."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _pack(batches, bins.value, classes):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return rows.mapInArrow(packed, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))


def fit_boosted_trees(
    train: DataFrame, gbt: GBTClassifier, classes: int, weight_col: str | None = None, slots: list[list[int]] | None = None
) -> list[GBTClassificationModel]:
    """A model for each label from 0 to ``classes`` - 1 that tells its rows from all others.

    ``train`` has label and features, whose weights are 0 or more. Rounds, depth and step are those
    of ``gbt``. With ``slots``, the trees of a label split on its own slots only.
    """
    spark = train.sparkSession
    sc = spark.sparkContext
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    parts = vector_parts(F.col("features"))
    rows = train.select("label", weight.alias("weight"), parts["indices"].alias("slots"), parts["values"].alias("values"))
    features = train.select("features").first()[0].size
    bins, seen = sc.broadcast(weight_bins(train)), sc.broadcast(slots and [np.array(s, np.int64) for s in slots])
    tasks = min(sc.defaultParallelism, train.count() // _TASK_ROWS + 1)
    blocks = _blocks(rows.repartition(tasks), bins, classes).persist(StorageLevel.MEMORY_AND_DISK)
    made: list[Future] = []
    before = None
    # MLlib's trees of a round are made node by node while the cluster grows those of the next one.
    with ThreadPoolExecutor(1) as pool:
        for i in range(gbt.getMaxIter()):
            trees = _grow(blocks, classes, gbt.getMaxDepth(), i > 0, bins, seen)
            made.append(pool.submit(lambda found: [_mllib_tree(spark, t, bins.value, features) for t in found], trees))
            if before:
                before.unpersist()
            # The new margins are made when the next trees are grown, so the old ones are kept until then.
            before, size = blocks, gbt.getStepSize() if i else 1.0
            blocks = before.map(lambda b, t=trees, s=size: _step(b, t, s, bins.value)).persist(StorageLevel.MEMORY_AND_DISK)
    for used in (before, blocks):
        used.unpersist()
    return [_mllib_model(spark, list(trees), gbt, features) for trees in zip(*[m.result() for m in made])]
