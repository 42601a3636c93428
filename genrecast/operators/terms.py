"""Terms of lyrics and their statistics, at term level and over hashed slots.

Tokens come from MLlib's ``Tokenizer`` (lower case, cut at each space, tab, LF, CR,
FF or VT; trailing empty pieces dropped) and stop words from ``StopWordsRemover`` with
the English list, ignoring case, so term-level statistics agree exactly with the
hashed feature vectors built from the same stages.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genrecast.functions.text import english_stop_words
from genrecast.functions.vectors import vector_parts

KEY = "song_id"
NUM_SLOTS = 10_000


def tokenizer(text_col: str = "lyrics", out: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol=out)


def stop_word_remover(tokens_col: str = "tokens", out: str = "terms") -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=tokens_col,
        outputCol=out,
        stopWords=english_stop_words(),
        caseSensitive=False,
        locale="en_US",
    )


def hashing_tf(terms_col: str = "terms", out: str = "raw_features", num_slots: int = NUM_SLOTS) -> HashingTF:
    return HashingTF(inputCol=terms_col, outputCol=out, numFeatures=num_slots, binary=False)


def tokenize(df: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """Adds ``tokens``."""
    return tokenizer(text_col).transform(df)


def with_terms(df: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """Adds ``terms``: tokens without English stop words, order kept."""
    return stop_word_remover().transform(tokenize(df, text_col)).drop("tokens")


def term_frequency(docs: DataFrame, key: str = KEY, carry: tuple[str, ...] = (), unique: bool = False) -> DataFrame:
    """(key, term, tf) for every term present in a document, empty term included.

    Columns in ``carry`` (functions of the key, such as the class) are kept on every
    row, which saves joining them back later. With ``unique``, no two documents share a
    key, so that each is counted on its own, without a shuffle or a table of all counts.
    """
    found = with_terms(docs.select(key, *carry, "lyrics"))
    if unique:
        # In sorted terms, each term lies between its first place and that of the next one.
        ordered = found.where("terms is not null").select(key, *carry, F.array_sort("terms").alias("terms"))
        places = F.transform("terms", lambda t, i: F.when((i == 0) | (t != F.get("terms", i - 1)), i))
        starts = ordered.withColumn("starts", F.array_compact(places))
        until = lambda j: F.coalesce(F.get("starts", j + 1), F.size("terms"))
        counts = F.transform(
            "starts", lambda i, j: F.struct(F.get("terms", i).alias("term"), (until(j) - i).cast("bigint").alias("tf"))
        )
        return starts.select(key, *carry, F.inline(counts))
    return (
        found.select(key, *carry, F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(key, *carry, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(docs: DataFrame) -> DataFrame:
    """(term, df): documents containing each term; one shuffle, of partial counts per term."""
    distinct = with_terms(docs.select("lyrics")).select(F.explode_outer(F.array_distinct("terms")).alias("term"))
    return distinct.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_weights(df_terms: DataFrame, n_docs: int) -> DataFrame:
    """idf = ln((m + 1) / (df + 1)) for each term, m = number of documents."""
    return df_terms.withColumn(
        "idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    )


def tfidf_terms(test_tf: DataFrame, idf: DataFrame, key: str = KEY) -> DataFrame:
    """TF-IDF of test documents with weights fitted elsewhere; unseen terms dropped."""
    return test_tf.join(idf.select("term", "idf"), "term").select(
        key, "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_terms(docs: DataFrame, label: str = "genre", k: int = 10) -> DataFrame:
    """The k most frequent non-empty terms per class, ties by term ascending.

    The rank filter lets Spark keep only a partial top-k per class before the
    shuffle, so a dominant class never lands whole in one task.
    """
    counts = (
        with_terms(docs.select(label, "lyrics"))
        .select(label, F.explode_outer("terms").alias("term"))
        .where(F.col("term") != "")
        .groupBy(label, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy(label).orderBy(F.col("n").desc(), F.col("term"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(label, "rank", "term", "n")
    )


def distinct_terms_estimate(docs: DataFrame, label: str = "genre") -> DataFrame:
    """Distinct non-empty terms per class, estimated with a HyperLogLog sketch of 2**15 registers."""
    terms = with_terms(docs.select(label, "lyrics")).select(label, F.explode_outer("terms").alias("term"))
    sketch = F.hll_sketch_agg("term", F.lit(15))
    return terms.where(F.col("term") != "").groupBy(label).agg(F.hll_sketch_estimate(sketch).alias("n_terms_approx"))


def hashed_term_frequency(docs: DataFrame, key: str = KEY, num_slots: int = NUM_SLOTS) -> DataFrame:
    """(key, slot, tf) from the hashed term-count vector of each document; no shuffle."""
    vec = hashing_tf(num_slots=num_slots).transform(with_terms(docs.select(key, "lyrics")))
    parts = vector_parts(F.col("raw_features"))
    return vec.select(key, F.explode(F.arrays_zip(parts["indices"].alias("slot"), parts["values"].alias("tf"))).alias("e")).select(
        key, F.col("e.slot").alias("slot"), F.col("e.tf").alias("tf")
    )


def slot_idf(spark: SparkSession, hashed_tf: DataFrame, n_docs: int, num_slots: int = NUM_SLOTS) -> DataFrame:
    """df and idf for every slot 0..num_slots-1; unused slots get idf = ln(m + 1)."""
    df_slots = hashed_tf.groupBy("slot").agg(F.count(F.lit(1)).alias("df"))
    slots = spark.range(num_slots).select(F.col("id").cast("int").alias("slot"))
    return (
        slots.join(df_slots, "slot", "left")
        .select("slot", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"))
        .withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    )


def term_slots(terms: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """(term, slot) with the slot HashingTF assigns, for a table of distinct terms."""
    one = terms.select("term", F.array("term").alias("_one"))
    hashed = hashing_tf("_one", "_v", num_slots).transform(one)
    return hashed.select("term", F.element_at(vector_parts(F.col("_v"))["indices"], 1).alias("slot"))


def hash_collisions(distinct_terms: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Slots shared by two or more distinct terms, with those terms sorted."""
    return (
        term_slots(distinct_terms, num_slots)
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.sort_array(F.collect_list("term")).alias("terms"))
        .where(F.col("n_terms") >= 2)
    )
