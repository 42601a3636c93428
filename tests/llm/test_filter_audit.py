"""The filter audit against a plain version that runs every order of the filters.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

import pytest

from genrecast.llm import filter_audit, queries

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_audit(docs, labels) -> dict:
    """(part, order, step) -> the counts, each order run from its first filter to its last."""
    smallest = {}
    for d in docs:
        if d["doc_id"] is not None:
            smallest[d["text"] or ""] = min(d["doc_id"], smallest.get(d["text"] or "", d["doc_id"]))
    marks = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in labels}
    judged = []
    for d in docs:
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first = smallest.get(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first is not None and (d["doc_id"] is None or d["doc_id"] > first),
        }
        judged.append((d["source"] or "", {f for f in fails if fails[f]}, *marks.get(d["doc_id"], (False, False))))
    found, shapley = {}, Counter()
    for part in {j[0] for j in judged}:
        own = [j[1:] for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                out = [j for j in left if f in j[0]]
                left = [j for j in left if f not in j[0]]
                failing = [j for j in own if f in j[0]]
                alone = sum(j[0] == {f} for j in own)
                lost = [sum(j[i] for j in out) for i in (1, 2)]
                found[part, order, step] = [len(left), len(out), len(failing) - len(out), alone, *lost]
                shapley[part, f] += len(out)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def _rows(found) -> dict:
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) for r in found.collect()}


def _folder(spark, scratch, docs: list[list[tuple]], labels: list[tuple]) -> str:
    for part in docs:
        table = spark.createDataFrame(part, "doc_id long, text string, source string, part string, n string, copy int")
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


FINE = " ".join(f"word{i}" for i in range(60))
FILES = [
    [(9, FINE, "a"), (8, "SHOUT " * 70, "a"), (7, FINE + " 5%", None), (4, None, "b")],
    [(5, FINE, "b"), (6, "", "a"), (3, "few words", None), (None, FINE, "a"), (None, None, None)],
    [(1, FINE, None), (2, FINE, "a"), (1, FINE, None), (10, "SHOUT " * 70, "b"), (11, "w " * 50_000, "")],
]


@pytest.mark.parametrize("files_a_batch", [1, 1000])
def test_audit_equals_every_order_run(spark, scratch, monkeypatch, files_a_batch):
    """Smaller ids of a text arrive in later files, so that originals become copies."""
    labels = [(9, 1, 0), (5, 1, 1), (1, 1, None), (3, 0, 1), (10, None, 1)]
    folder = _folder(spark, scratch, [[(*row, "x", "y", 1) for row in part] for part in FILES], labels)
    monkeypatch.setattr(queries, "FILES_A_BATCH", files_a_batch)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    marked = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert _rows(queries.filter_interactions(spark, folder)) == plain_audit(docs, marked)


def test_audit_of_no_documents(spark, scratch):
    assert queries.filter_interactions(spark, _folder(spark, scratch, [[]], [])).count() == 0


def test_audit_goes_on_with_new_files(spark, scratch):
    """A second call takes up the stream where the first one ended."""
    filters = {"short": queries.F.length("text") < 10}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for part in FILES[:2]:
        spark.createDataFrame(part, "doc_id long, text string, source string").write.mode("append").parquet(f"{scratch}/docs")
        stream = spark.readStream.schema("doc_id long, text string, source string").parquet(f"{scratch}/docs")
        filter_audit.count_failures(stream, labels, filters, f"{scratch}/audit")
    changes = spark.read.schema(filter_audit.COUNTS).parquet(f"{scratch}/audit/changes")
    totals = {r["copy"]: r["n"] for r in changes.groupBy("copy").agg({"n": "sum"}).toDF("copy", "n").collect()}
    assert totals == {True: 4, False: 5}


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the test tables")
def test_audit_of_the_test_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    marked = spark.read.parquet(f"{sf_small}/labels.parquet").collect()
    assert _rows(queries.filter_interactions(spark, sf_small)) == plain_audit(docs, marked)
