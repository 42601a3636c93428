"""Finds benchmark passages in documents by winnowed fingerprints.

Documents and benchmark items are hashed in runs of five words, and the smallest hash of
every six neighbouring runs is a fingerprint. Two texts that share ten consecutive words
share all hashes of that span, so also its minimum: no shared span of ten words is missed.
Documents with a common fingerprint are read again, and the spans around the hits are
extended to ten words and compared word for word.

Arrays are exploded with explode_outer: for explode, the optimizer derives a filter on the
array's size, which would compute the hashes again for every word.

An item of under ten words counts as one window. Its length is hashed as a whole, which
adds one pass over the words for each such length in the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.llm.text import grams, plain_words
from genrecast.session import written

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1


def _folded(text: Column) -> Column:
    """``text`` in lower case; a sigma looks the same whatever follows it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """``texts`` (with ``_words``) and their distinct fingerprints in ``_prints``."""
    hashed = texts.withColumn("_hashes", grams("_words", GRAM))
    full = F.slice("_hashes", 1, F.greatest(F.size("_words") - (SPAN - 1), F.lit(0)))
    minima = F.transform(full, lambda x, i: F.least(x, *[F.get("_hashes", i + j) for j in range(1, WINDOW)]))
    whole = [grams("_words", m) for m in short]
    return hashed.withColumn("_prints", F.array_distinct(F.concat(minima, *whole))).drop("_hashes")


def _in_bins(prints: str) -> Column:
    """The hashes of an array by remainder, in about as many bins as each then holds.

    A document with much of the benchmark has as many hashes as words; each word then searches one bin.
    """
    n = F.ceil(F.sqrt(F.size(prints))).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.filter(prints, lambda h: F.pmod(h, n) == i))


def _is_in(bins: str, value: Column) -> Column:
    """Whether an array made by :func:`_in_bins` has ``value``."""
    return F.array_contains(F.get(bins, F.pmod(value, F.size(bins)).cast("int")), value)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct (item_id, span) of every window; span is its words joined by spaces."""
    n = F.size("_words")
    begin = F.sequence(F.lit(1), F.greatest(n - (SPAN - 1), F.lit(1)))
    spans = F.transform(begin, lambda i: F.array_join(F.slice("_words", i, SPAN), " "))
    return items.select("item_id", F.explode_outer(spans).alias("span")).distinct()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row with the words and items it shares with the benchmark.

    Columns: doc_id, n_words, n_hit (words inside a shared window), n_items, item_ids
    (sorted as strings). ``docs`` needs a unique doc_id and text, ``benchmark`` item_id and
    text; other columns are ignored. Null and empty texts have no words and no hits; an
    item without an id marks words but is not listed; repeated items count once.
    """
    items = written(
        benchmark.select("item_id", plain_words(F.col("text")).alias("_words")).where(F.size("_words") > 0),
        "benchmark-words",
    )
    lengths = items.where(F.size("_words") < SPAN).select(F.size("_words").alias("n")).distinct()
    short = sorted(r.n for r in lengths.collect())  # at most SPAN - 1 numbers
    folded_items = items.withColumn("_words", F.transform("_words", _folded))
    known = written(
        _fingerprints(folded_items, short).select(F.explode_outer("_prints").alias("print")).distinct(), "benchmark-prints"
    )
    # This also folds letters beyond A-Z; that only adds candidates for the exact check.
    folded = docs.select("doc_id", plain_words(_folded(F.col("text"))).alias("_words"))
    prints = _fingerprints(folded, short).select("doc_id", F.explode_outer("_prints").alias("print"))
    found = prints.join(known, "print").groupBy("doc_id").agg(F.collect_set("print").alias("_prints"))
    suspects = written(found.select("doc_id", _in_bins("_prints").alias("_found")), "suspects")
    shared = _shared_windows(docs, suspects, items, short)
    counts = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(shared, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def _shared_windows(docs: DataFrame, suspects: DataFrame, items: DataFrame, short: list[int]) -> DataFrame:
    """Per suspect document the words covered by shared windows and the items they are from."""
    texts = docs.select("doc_id", "text").join(suspects, "doc_id")
    words = texts.select(
        "doc_id", "_found", plain_words(F.col("text")).alias("_words"), plain_words(_folded(F.col("text"))).alias("_folded")
    )
    n = F.size("_words")

    def around(k: int, span: int) -> Column:
        """(start, words) of the spans that contain a run of ``k`` words with a found hash."""
        hit = F.transform(grams("_folded", k), lambda h, i: F.when(_is_in("_found", h), i))
        begin = F.flatten(
            F.transform(F.filter(hit, lambda i: i.isNotNull()), lambda i: F.sequence(F.greatest(i - (span - k), F.lit(0)), i))
        )
        inside = F.filter(F.array_distinct(begin), lambda i: i + span <= n)
        return F.transform(
            inside,
            lambda i: F.struct(
                i.alias("start"), F.lit(span).alias("len"), F.array_join(F.slice("_words", i + 1, span), " ").alias("span")
            ),
        )

    windows = F.concat(around(GRAM, SPAN), *[around(m, m) for m in short])
    found = words.select("doc_id", F.explode_outer(windows).alias("w")).select("doc_id", "w.*")
    hits = found.join(_benchmark_windows(items), "span")
    covered = F.flatten(
        F.transform(F.collect_set(F.struct("start", "len")), lambda w: F.sequence(w["start"], w["start"] + w["len"] - 1))
    )
    return hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
