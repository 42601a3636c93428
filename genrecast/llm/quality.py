"""Quality rules whose cutoffs carry a statistical guarantee.

Each document gets a few shares (symbols, capitals, repeated lines, repeated words). A
share above its cutoff rejects the document. Cutoffs come from labelled documents: a
cutoff may only be used where an exact binomial test shows, for that stratum, that it
rejects at most the allowed part of the good documents. The error level is divided by
the number of strata and rules tested, so all guarantees hold together. A stratum with
too few labelled good documents certifies nothing and keeps all that the fixed rules keep.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrecast.llm.text import spaced_words
from genrecast.session import written

#: Shares that rules can cut, and the expression of each over the counted columns.
SHARES = {
    "symbol_share": "n_symbols + n_shouts / word_chars",
    "capital_share": "n_capitals / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05
GRID = 50


def _repeated_words(texts: DataFrame) -> DataFrame:
    """``texts`` (with ``_words``) and ``n_repeat_words``: words inside a 3-word window
    that occurs more than once in the text.

    Every window is one long, its hash above its position, so that after sorting equal
    windows are neighbours. In very long texts few bits are left for the hash, so the words
    of the windows found are compared too. Covered words are then summed over the repeated
    positions.
    """
    words, mask = F.col("_words"), F.col("_mask")
    # Low bits hold the position; the mask clears them.
    masked = texts.withColumn(
        "_mask", F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(words))))
    )
    window = lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(mask) + i
    keyed = masked.withColumn(
        "_keys", F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), window))
    )
    keys = F.col("_keys")
    # Differing bits of neighbours lie in the position part only if the windows are equal.
    near = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(mask) == 0, F.lit(False))
    found = F.filter(keys, lambda x, j: near(x, F.get(keys, j + 1)) | near(x, F.get(keys, j - 1)))
    at = F.transform(found, lambda x: x.bitwiseAND(F.bitwise_not(mask)).cast("int"))
    spelled = lambda i: F.struct(F.concat_ws(" ", *[F.get(words, i + k) for k in range(3)]).alias("words"), i.alias("at"))
    alike = keyed.withColumn("_found", F.sort_array(F.transform(at, spelled)))
    same = lambda x, j: F.coalesce(x["words"] == F.get("_found", j)["words"], F.lit(False))
    repeated = F.filter("_found", lambda x, j: same(x, j + 1) | same(x, j - 1))
    placed = alike.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    gap = lambda x, j: F.least(F.lit(3), F.coalesce(F.get("_at", j + 1) - x, F.lit(3)))
    total = F.aggregate(F.transform("_at", gap), F.lit(0).cast("long"), lambda a, x: a + x)
    return placed.withColumn("n_repeat_words", total).drop("_mask", "_keys", "_found", "_at")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counted columns and shares of each text; a share of nothing is 0."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = _repeated_words(docs.withColumns({"_words": spaced_words(F.col(text)), "_lines": lines}))
    out = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_shouts": F.regexp_count(body, F.lit(r"[!?=+~^_{}\[\]\\]")).cast("long"),
            "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
        }
    ).drop("_words", "_lines")
    return out.withColumns({k: F.coalesce(F.try_divide(*_parts(v)), F.lit(0.0)) for k, v in SHARES.items()})


def _parts(share: str) -> tuple[Column, Column]:
    above, below = share.split(" / ")
    return F.expr(above), F.col(below)


def _log_factorial(n: Column) -> Column:
    series = n * F.log(n) - n + 0.5 * F.log(2 * math.pi * n) + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n < 2, F.lit(0.0)).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float, steps: int = 1000) -> Column:
    """P(X <= k) for X binomial(n, p), or 1 where k is not below the mean.

    Terms are summed from k downwards, where they shrink; after ``steps`` terms the rest
    is replaced by its geometric upper bound, so the value is never too small.
    """
    k, n = k.cast("double"), n.cast("double")
    log_top = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    odds = (1 - p) / p
    ratio = lambda j: (k - j) / (n - k + j + 1) * odds
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    step = lambda a, j: F.struct(
        (a["term"] * ratio(j)).alias("term"), (a["total"] + a["term"] * ratio(j)).alias("total")
    )
    terms = F.sequence(F.lit(0), F.least(k, F.lit(float(steps))).cast("int"))
    rest = lambda a: a["total"] + a["term"] / F.greatest(F.lit(1e-12), 1 - ratio(F.lit(0)))
    return F.when(k < n * p, F.least(F.lit(1.0), F.exp(log_top) * F.aggregate(terms, start, step, rest))).otherwise(1.0)


def certify_cutoffs(
    measured: DataFrame,
    stratum: str,
    good: str,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """The cutoff of each rule for every stratum of the labelled, measured documents.

    ``good`` is 1 for documents that must stay and 0 for bad ones. Returns one row per
    stratum with a ``cutoffs`` map from share name to cutoff; a rule without a certified
    cutoff that rejects any bad document is absent. Candidates are ``GRID`` equal steps.
    Every good document counts, so ``max_false_rejection`` bounds all rules together.
    """
    strata = F.coalesce(F.col(stratum), F.lit(""))
    long = measured.where(F.col(good).isin(0, 1)).select(
        strata.alias("stratum"),
        F.col(good).alias("good"),
        F.explode(F.create_map(*[x for s in SHARES for x in (F.lit(s), F.col(s))])).alias("rule", "share"),
    )
    # A share fails the cutoff c / GRID for every whole c below share * GRID.
    bins = long.groupBy("stratum", "rule", F.least(F.ceil(F.col("share") * GRID), F.lit(GRID + 1)).alias("bin")).agg(
        F.sum("good").alias("n_good"), F.sum(1 - F.col("good")).alias("n_bad")
    )
    total = bins.groupBy("stratum", "rule").agg(
        F.sum("n_good").alias("all_good"), F.collect_list(F.struct("bin", "n_good", "n_bad")).alias("bins")
    )
    count = lambda field: F.aggregate(
        F.filter("bins", lambda b: b["bin"] > F.col("step")), F.lit(0).cast("long"), lambda a, b: a + b[field]
    )
    tried = total.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(GRID)))).select(
        "stratum", "rule", "all_good", "step", count("n_good").alias("lost"), count("n_bad").alias("caught")
    )
    tests = measured.agg((F.count_distinct(strata) * len(SHARES)).alias("tests"))
    certified = (
        tried.crossJoin(F.broadcast(tests))
        .where(F.col("caught") > 0)
        .where(
            binomial_tail(F.col("lost"), F.col("all_good"), max_false_rejection / len(SHARES))
            <= error_level / F.col("tests")
        )
    )
    # The test bounds the good documents lost, so they only break ties. A lower cutoff loses
    # no fewer: all above the one taken pass too, and trying many needs no smaller error level.
    best = certified.groupBy("stratum", "rule").agg(
        F.min(F.struct((-F.col("caught")).alias("missed"), "lost", (-F.col("step")).alias("step"))).alias("best")
    )
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", -F.col("best.step") / GRID))).alias("cutoffs")
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words in repeated windows.
    """
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    joined = measured.join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
    over = reduce(Column.__or__, [F.coalesce(F.col(s) > F.col("_cutoffs")[s], F.lit(False)) for s in SHARES])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~over}).drop("_stratum", "_cutoffs")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", also: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored).
    A null text counts as empty, a null stratum is a stratum of its own; repeated rows
    are judged alike. Columns of ``docs`` beside doc_id, ``stratum`` and those in ``also`` are dropped.
    """
    measured = written(measure(docs.select("doc_id", stratum, "text", *also)).drop("text"), "quality-counts")
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    cutoffs = written(certify_cutoffs(measured.drop(*also).join(marks, "doc_id"), stratum, "quality"), "quality-cutoffs")
    return judge(measured, cutoffs, stratum)
