"""Every document operator on empty tables, and on rows with nulls, repeats and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from genrecast.llm import decontamination, language, licenses, mixing, pages, quality, simhash, token_files, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string"
#: Names that operators also use for columns of their own.
CLASHING = (
    "n_words size copies weight rate target bits key span print letters kept _words _row _prints pos gram stratum"
    " quality toxic score host rule url_score wrapper part block"
).split()
ROWS = [
    (1, None, None, None),
    (2, "", "aa", "s"),
    (3, "some words of the first text", "aa", "s"),
    (3, "some words of the first text", "aa", "s"),
    (4, "some words of the first text", "bb", None),
    (None, "a text without an id", None, "t"),
    (5, "w " * 20_000, "aa", "s"),
]


def _token_rows(docs, scratch):
    path = f"{scratch}/tokens"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return token_files.read_tokens(docs.sparkSession, path)


OPERATORS = {
    "language": lambda d, m, _: language.detect_language(d, language.train_language_model(d)),
    "toxicity": lambda d, m, _: toxicity.score_toxicity(d, toxicity.train_toxicity_model(d, m)),
    "licenses": lambda d, m, _: licenses.find_licenses(d),
    "decontamination": lambda d, m, _: decontamination.find_benchmark_passages(d, m),
    "pages": lambda d, m, _: pages.extract_main_text(d),
    "mixing": lambda d, m, _: mixing.plan_copies(d),
    "simhash": lambda d, m, _: simhash.group_near_duplicates(d),
    "token files": lambda d, m, s: _token_rows(d, s),
    "quality": lambda d, m, _: quality.apply_quality_rules(d, m),
    "urls": lambda d, m, _: urls.filter_urls(d, [urls.UrlRule("net", "/", allow=False)]),
}


def _tables(spark, rows):
    """Documents that also pass for pages, and marks that pass for labels and benchmark items."""
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in CLASHING})
    docs = docs.withColumns({"page_id": F.col("doc_id"), "url": F.concat(F.lit("http://x.net/"), "lang"), "html": F.col("text")})
    marks = docs.select("doc_id", "text", F.col("doc_id").alias("item_id"), (F.col("doc_id") % 2).alias("quality"))
    return docs, marks.withColumn("toxic", F.col("quality"))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(spark, scratch, name):
    assert OPERATORS[name](*_tables(spark, []), scratch).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, scratch, name):
    found = OPERATORS[name](*_tables(spark, ROWS), scratch).collect()
    assert len(found) == len(ROWS)
    key = "page_id" if name in ("pages", "urls") else "doc_id"
    assert sorted(str(r[key]) for r in found) == sorted(str(r[0]) for r in ROWS)
    copies = [r for r in found if r[key] == 3]
    if name != "token files":  # there each copy has its own place
        assert copies[0] == copies[1]


def test_a_single_language_is_always_predicted(spark):
    docs = spark.createDataFrame([(1, "some words", "aa", None), (2, "12", None, None)], DOCS)
    found = language.detect_language(docs, language.train_language_model(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "und"] and all(0 <= r.score <= 1 for r in found)


def test_pipeline_drops_what_each_stage_finds(spark, scratch):
    words = lambda seed, n=200: " ".join(f"w{(i * i + seed * 7919) % 100_003}" for i in range(n))
    passage = words(50, 30)
    texts = {1: words(1), 2: words(1), 3: words(3), 4: words(4, 10), 5: f"{words(5)} {passage}", 6: None}
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in texts.items()], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [1, 3]


def test_pipeline_keeps_rows_without_id_and_one_of_repeated_rows(spark, scratch):
    words = lambda seed, n=200: " ".join(f"w{(i * i + seed * 7919) % 100_003}" for i in range(n))
    passage = words(50, 30)
    rows = [(1, words(1)), (1, words(1)), (None, words(2)), (None, words(3)), (None, words(4, 10)), (None, f"{words(5)} {passage}")]
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in rows], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(0, words(2)), (0, words(3)), (1, words(1))])
