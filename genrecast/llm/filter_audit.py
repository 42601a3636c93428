"""Shows what each filter removes, alone and after the others, while documents keep arriving.

Documents are read as a stream. The filters on content are judged at once. Whether a text is a
copy depends on all documents, so streaming state keeps the smallest doc_id of every text. When
a smaller one arrives, the document counted as the original before is taken out of its counter
and counted as a copy. The counters of each part, by the set of filters that a document fails,
are enough to work out any order of the filters afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_TEXT = ["head", "tail"]
_KIND = ["part", "fails", "good", "toxic"]
DOCS = "head long, tail long, doc_id long, part string, fails int, good boolean, toxic boolean, n long"
COUNTS = "part string, fails int, good boolean, toxic boolean, copy boolean, n long"
_LAST = 2**63 - 1


def _is_copy(docs: pd.DataFrame) -> pd.Series:
    return docs["doc_id"] > docs.groupby(_TEXT)["doc_id"].transform("min")


def _summed(docs: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return docs.groupby(by, as_index=False, sort=False)["n"].sum()


def settle(arrived: pd.DataFrame, known: pd.DataFrame | None) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(changes of the counters, originals known from now on) when ``arrived`` joins ``known``.

    Both have the columns of DOCS; ``known`` has the rows with the smallest doc_id of each text.
    """
    new = arrived.assign(known=False)
    docs = new if known is None else pd.concat([known.assign(known=True), new], ignore_index=True)
    docs["copy"] = _is_copy(docs)
    added = docs[~docs["known"]]
    late = docs[docs["known"] & docs["copy"]]
    changes = pd.concat([added, late, late.assign(copy=False, n=-late["n"])])
    originals = _summed(docs[~docs["copy"]], [*_TEXT, "doc_id", *_KIND])
    return _summed(changes, [*_KIND, "copy"]), originals


def _presettle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each batch of rows, copies of a smaller doc_id need no state: they are only counted.

    Thus a text that very many documents share sends few rows to the task that keeps it.
    """
    for docs in frames:
        copy = _is_copy(docs)
        counted = _summed(docs[copy], _KIND).assign(head=0, tail=0, doc_id=0, settled=True)
        yield pd.concat([docs[~copy].assign(settled=False), counted])


def _keep_smallest(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Changes of the counters for one bucket of texts, whose originals are its state."""
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    changes = []
    for docs in frames:
        settled = docs["settled"]
        changes.append(docs[settled].assign(copy=True)[[*_KIND, "copy", "n"]])
        if not settled.all():
            change, known = settle(docs.loc[~settled, [*_TEXT, "doc_id", *_KIND, "n"]], known)
            changes.append(change)
    if known is not None:
        table, sink = pa.Table.from_pandas(known, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
    yield _summed(pd.concat(changes), [*_KIND, "copy"])


def count_failures(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column], out: str, buckets: int = 64
) -> None:
    """Reads all that the stream ``docs`` has now and writes the changes of the counters to ``out``.

    ``docs`` is a streaming DataFrame with doc_id, text and source, ``labels`` a table with
    doc_id, quality and toxic. ``filters`` maps names to conditions that are true for a document
    that fails. Calling it again with the same arguments goes on with the files added since, and
    an interrupted run is taken up where it stopped.

    The smallest ids are kept in so many ``buckets``; a bucket is rewritten whenever one of its
    texts arrives, so some ten thousand documents in each are a good size. The number must not
    change between calls.
    """
    fails = sum((F.coalesce(c.cast("int"), F.lit(0)) * 2**i for i, c in enumerate(filters.values())), F.lit(0))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.xxhash64(text).alias("head"),
        F.xxhash64(F.lit("tail"), text).alias("tail"),
        F.col("doc_id").cast("long"),
        F.coalesce("source", F.lit("")).alias("part"),
        fails.alias("fails"),
    )
    marks = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))]
    marked = judged.join(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks), "doc_id", "left")
    known = [F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")]
    rows = marked.select(*_TEXT, F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "part", "fails", *known, F.lit(1).cast("long").alias("n"))
    # What is settled goes to any bucket; its own hash spreads it.
    own = F.when(F.col("settled"), F.xxhash64(*_KIND, "n")).otherwise(F.col("head"))
    dealt = rows.mapInPandas(_presettle, DOCS + ", settled boolean").withColumn("bucket", F.pmod(own, F.lit(buckets)))
    changes = dealt.groupBy("bucket").applyInPandasWithState(
        _keep_smallest, COUNTS, "originals binary", "append", GroupStateTimeout.NoTimeout
    )
    (
        changes.writeStream.format("parquet")
        .option("path", f"{out}/changes")
        .option("checkpointLocation", f"{out}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def audit_filters(changes: DataFrame, names: str) -> DataFrame:
    """What each filter does in every order of the filters, for every part.

    ``changes`` are those that :func:`count_failures` wrote; ``names`` has a letter for each of
    its filters in their order, and one for the removal of copies at the end. Columns: part,
    filter_order, step (from 1), and of this step's filter: kept, removed, redundant (failing,
    but removed earlier), unique_fails (failing no other), good_lost, toxic_lost, and shapley, the
    documents it removes summed over all orders. Without documents there are no parts.
    """
    bits = {x: 2**i for i, x in enumerate(names)}
    fails = F.col("fails") + F.when(F.col("copy"), bits[names[-1]]).otherwise(0)
    good, toxic = (F.sum(F.when(F.col(c), F.col("n")).otherwise(0)) for c in ("good", "toxic"))
    counted = changes.groupBy("part", fails.alias("fails")).agg(F.sum("n").alias("n"), good.alias("good"), toxic.alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("kinds"))
    steps = [
        {"filter_order": "".join(o), "step": i + 1, "own": bits[x], "before": sum(bits[y] for y in o[:i])}
        for o in permutations(sorted(names))
        for i, x in enumerate(o)
    ]
    kind = "array<struct<filter_order:string,step:int,own:int,before:int>>"
    every = parts.select("part", "kinds", F.inline(F.from_json(F.lit(json.dumps(steps)), kind)))

    def total(value: str, chosen) -> Column:
        add = lambda a, k: a + F.when(chosen(k["fails"]), k[value]).otherwise(F.lit(0))
        return F.aggregate("kinds", F.lit(0).cast("long"), add)

    own, before = F.col("own"), F.col("before")
    failing = lambda f: f.bitwiseAND(own) != 0
    passed = lambda f: f.bitwiseAND(before) == 0
    removed = lambda f: failing(f) & passed(f)
    # A document failing k filters is removed by each of them in one k-th of the orders.
    orders = factorial(len(names))
    share = lambda a, k: a + F.when(failing(k["fails"]), k["n"] * (F.lit(orders) / F.bit_count(k["fails"])).cast("long")).otherwise(F.lit(0))
    return every.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda f: passed(f) & ~failing(f)).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda f: failing(f) & ~passed(f)).alias("redundant"),
        total("n", lambda f: f == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        F.aggregate("kinds", F.lit(0).cast("long"), share).alias("shapley"),
    )
