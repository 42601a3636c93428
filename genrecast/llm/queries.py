"""The document operators as queries over a folder of Parquet tables.

Each function takes (spark, data_dir) and reads whole tables: documents, labels, benchmark
or pages. Models learn from four fifths of the documents, chosen by a checksum of doc_id;
``held_out`` marks the rest, on which they can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm import (
    decontamination,
    filter_audit,
    language,
    licenses,
    mixing,
    pages,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
    urls,
)
from genrecast.llm.text import spaced_words
from genrecast.session import fresh_dir
from genrecast.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
COUNTED_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
END_ID = 2
#: What the audited filters object to: few words, repeated words, capitals and symbols, in this order.
FILTER_NAMES = "ABCDE"
FILES_A_BATCH = 1000
URL_RULES = [
    urls.UrlRule("net", "/", allow=False),
    urls.UrlRule("example.net", "/en/", allow=True),
    urls.UrlRule("example.com", "/de/", allow=False),
    urls.UrlRule("org", "/fr/", allow=True),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _joined(values: str) -> Column:
    return F.array_join(values, ",")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.detect_language(docs, language.train_language_model(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a score of 0.5 or more predicts a toxic one."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(docs.where(~_held_out()), _read(spark, data_dir, "labels"))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.find_licenses(_read(spark, data_dir, "documents"))
    return found.withColumns({"base_labels": _joined("base_labels"), "labels": _joined("labels")})


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document repeats passages of benchmark items."""
    found = decontamination.find_benchmark_passages(
        _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(_joined("item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_main_text(_read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the target of its source."""
    planned = mixing.plan_copies(_read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its near-duplicates."""
    found = simhash.group_near_duplicates(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read from the files written."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(_read(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_tokens(spark, path, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    found = quality.apply_quality_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    return urls.filter_urls(_read(spark, data_dir, "pages"), URL_RULES).drop("url_score")


def token_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether they fit in a training window."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_TOKENIZER)
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), model, TOKEN_LIMIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of the filters.

    They remove documents with few words (A), few different words (B), many capitals (C) or
    symbols (D), and copies of a document with a smaller id (E).
    """
    # The pattern matches the table only, be it a file or a folder.
    path = table_path(data_dir, "documents")[:-1] + "[t]"
    columns = "doc_id long, text string, source string"
    docs = spark.readStream.schema(columns).option("maxFilesPerTrigger", FILES_A_BATCH).parquet(path)
    text = F.coalesce("text", F.lit(""))
    words = spaced_words(text)
    filters = {
        "few words": F.size(words) < 50,
        "repeated words": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "symbols": text.rlike("[#$%&*|]"),
    }
    # About ten thousand documents a bucket; the files' footers hold the number of rows.
    buckets = max(64, _read(spark, data_dir, "documents").count() // 10_000)
    out = fresh_dir(spark, "filter-audit")
    filter_audit.count_failures(docs, _read(spark, data_dir, "labels"), filters, out, buckets)
    changes = spark.read.schema(filter_audit.COUNTS).parquet(f"{out}/changes")
    return filter_audit.audit_filters(changes, FILTER_NAMES)
