"""Mixes document sources to target weights by repeating or thinning documents.

The words of all sources are shared out by weight. No source may be repeated more than a
set number of times; what it cannot take goes to the others by weight. A source's target
over its size is its rate: every document is taken floor(rate) times, plus once more with
a probability equal to the fraction, decided by a seeded hash of its id. Chance can take a
source of few documents far from its target, so each uses the best of several seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrecast.llm.text import spaced_words
from genrecast.session import written

MAX_REPEATS = 3
SEED = 42
#: Seeds tried for each source.
DRAWS = 32
_PRECISION = 2**53


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.size(spaced_words(text)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``sizes`` with ``weight``: 1, 2, .. ``cycle``, repeating, in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def share_out(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight) with each source's ``target`` and ``rate``.

    With sources ordered by limit over weight, those that reach their limit come first.
    The common level is the highest that any such prefix leaves for the rest.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_room), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) - before(limit)) / (
        F.sum("weight").over(all_rows) - before(F.col("weight").cast("double"))
    )
    leveled = sizes.withColumn("_level", level)
    target = F.least(limit, F.col("weight") * F.max("_level").over(all_rows))
    return leveled.withColumn("target", target).drop("_level").withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _copies(rate: Column, seed: Column, max_repeats: int) -> Column:
    draw = F.pmod(F.xxhash64(seed, "doc_id"), F.lit(_PRECISION)) / F.lit(float(_PRECISION))
    whole = F.floor(rate)
    return F.least(whole + (draw < rate - whole).cast("int"), F.lit(max_repeats)).cast("int")


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    renamed = rates.withColumnRenamed("source", "_source")
    return docs.join(renamed, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def choose_seeds(sized: DataFrame, rates: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """``rates`` with the ``_seed`` that takes each source's words nearest to its target.

    ``sized`` has doc_id, source and size. All seeds are tried in one aggregation; of
    equally good ones the smallest is used.
    """
    seeds = range(seed, seed + DRAWS)
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s), max_repeats)).alias(f"_{s}") for s in seeds]
    tried = _with_rates(sized, rates).groupBy("source", "source_size", "target", "rate").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in seeds]
    return tried.select("source", "source_size", "target", "rate", F.array_min(F.array(*misses))["seed"].alias("_seed"))


def plan_copies(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``, how often the mix takes each.

    A null text has size 0 and a null source is a source of its own. Rows with equal
    doc_id and source are decided alike. The same ids, sizes and seed always give the same
    mix. Columns of ``docs`` that have the name of one added here, or are named rate, are left out.
    """
    docs = docs.drop("_source", "_seed", "source_size", "target", "rate")
    size = word_count(F.col("text"))
    sized = written(docs.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = written(share_out(cyclic_weights(sizes), max_repeats), "mixing-rates").drop("weight")
    seeded = written(choose_seeds(sized, rates, max_repeats, seed), "mixing-seeds")
    copies = _copies(F.col("rate"), F.col("_seed"), max_repeats)
    return _with_rates(docs, seeded).withColumns({"size": size, "copies": copies}).drop("rate", "_seed")


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``plan_copies`` decides."""
    planned = plan_copies(docs.select("doc_id", "source", "text", F.struct("*").alias("_row")), max_repeats, seed)
    repeated = planned.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("_row.*")
