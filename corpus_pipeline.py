"""Turns raw documents into token files for training, in five stages.

Each stage works on what the one before it kept. ``run`` writes every result as Parquet in
the shared folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm import decontamination, mixing, quality, simhash, token_files
from genrecast.llm.queries import END_ID, tokenizer_file
from genrecast.session import fresh_dir, written
from genrecast.sources.tables import table_path


def _row_key() -> Column:
    """Tells rows apart by doc_id and content, in the order of doc_id; rows without one come last."""
    missing = F.col("doc_id").isNull()
    return F.struct(missing.alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text", "lang").alias("content"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    judged = quality.apply_quality_rules(docs.withColumn("row_key", _row_key()), labels, also=("row_key",))
    good = written(judged.where("kept").select("row_key"), "good-documents")
    return docs.join(good, _row_key() == good["row_key"], "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id."""
    groups = simhash.group_near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    rows = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row_key")).agg(F.count("*").alias("n_rows"))
    first = written(rows, "first-documents")
    chosen = lambda some: docs.join(first.where(some), _row_key() == first["row_key"], "left_semi")
    # Only rows that are there several times need a shuffle of their texts.
    repeated = chosen("n_rows > 1").withColumn("row_key", _row_key()).dropDuplicates(["row_key"]).drop("row_key")
    return chosen("n_rows = 1").unionByName(repeated)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontamination.find_benchmark_passages(docs.select(_row_key().alias("doc_id"), "text"), benchmark)
    leaked = written(found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")), "leaked-documents")
    return docs.join(leaked, _row_key() == leaked["row_key"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until each source is near its target."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, read back from the token files."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(docs, path, tokenizer_file(), END_ID)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
