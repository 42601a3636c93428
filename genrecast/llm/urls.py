"""Filters URLs by host and path rules and, where no rule fits, by a character model.

URLs that rules accept or reject train two Markov models over characters. Each predicts a
character from up to four before it, and falls back on shorter contexts where it has seen
little. A URL's score is its mean log-likelihood ratio per character, and the score that
best separates URLs held out of training is the cutoff. All counts are exact and stay in
tables, so that the models grow with the URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrecast.llm.text import lower_ascii
from genrecast.session import written

ORDER = 4
SMOOTHING = 2.0
_BIN = 0.02


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or block URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


def split_url(url: Column) -> tuple[Column, Column]:
    """(host in lower case, path) of a URL; both empty for null or without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def match_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with host, path, ``rule`` (host and path of the longest that fits, or null)
    and ``rule_verdict``."""
    host, path = split_url(F.col("url"))
    out = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, "allow" if r.allow else "block").otherwise(verdict)
    return out.withColumns({"rule": rule, "rule_verdict": verdict})


def _grams(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character of url: ``gram`` is that and the ``ORDER`` before it."""
    characters = F.regexp_extract_all(F.lower("url"), F.lit("(?s)."), F.lit(0))
    split = urls.withColumn("_padded", F.concat(F.array_repeat(F.lit("\0"), ORDER), characters)).drop("url")
    gram = lambda x, i: F.concat(*[F.get("_padded", i + j) for j in range(ORDER)], x)
    after = F.slice("_padded", ORDER + 1, F.size("_padded"))
    return split.withColumn("gram", F.explode(F.transform(after, gram))).drop("_padded")


def _ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): the log-likelihood ratio of the last character of every gram.

    ``counts`` has gram, bad and good, the places of each gram in rejected and accepted URLs.
    Every order adds its counts to the estimate of the order below.
    """
    found = None
    for order in range(ORDER + 1):
        gram = F.substring("gram", ORDER + 1 - order, order + 1)
        same = Window.partitionBy(F.substring("gram", 1, order))
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        level = level.withColumns({"all_bad": F.sum("bad").over(same), "all_good": F.sum("good").over(same)})
        if found is None:
            level = level.withColumns({"p_bad": F.lit(1 / 256), "p_good": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.substring("gram", 2, order)).join(found, "shorter")
        p = lambda c: (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)
        level = level.select("gram", p("bad").alias("p_bad"), p("good").alias("p_good"))
        found = level.withColumnRenamed("gram", "shorter")
    return level.select("gram", (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def score_urls(matched: DataFrame) -> DataFrame:
    """``matched`` (with url, accepted and trains) with ``url_score``, the mean ratio per character.

    Higher means more like accepted URLs; a null or empty URL scores 0. Rows that train and
    have ``accepted`` 0 or 1 make the models.
    """
    # A checksum stands for the URL, so that a long one is not repeated for each character.
    keyed = matched.groupBy("url").agg(
        *[F.count_if(F.col("trains") & (F.col("accepted") == i)).alias(c) for i, c in enumerate(("bad", "good"))]
    )
    # URLs are short, but make many runs of characters: they are spread over all tasks, however few bytes they have.
    tasks = int(matched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = keyed.where("url != ''").withColumn("key", F.md5("url")).repartition(tasks, "key")
    urls = written(spread, "distinct-urls")
    grams = _grams(urls)
    counts = written(grams.groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "url-grams")
    ratios = written(_ratios(counts), "url-ratios")
    scores = grams.select("key", "gram").join(ratios, "gram").groupBy("key").agg(F.avg("ratio").alias("url_score"))
    joined = matched.withColumn("key", F.md5("url")).join(written(scores, "url-scores"), "key", "left").drop("key")
    return joined.withColumn("url_score", F.coalesce("url_score", F.lit(0.0)))


def _cutoff(scored: DataFrame) -> float:
    """The score with the fewest errors, both classes weighing the same."""
    bins = F.floor(F.greatest(F.least("url_score", F.lit(10.0)), F.lit(-10.0)) / _BIN)
    rows = scored.groupBy(bins.alias("bin")).agg(F.sum("accepted").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    good, n = np.array([r.good for r in rows], float), np.array([r.n for r in rows], float)
    bad = n - good
    if not good.sum() or not bad.sum():
        return 0.0
    errors = np.r_[0, np.cumsum(good)] / good.sum() + 1 - np.r_[0, np.cumsum(bad)] / bad.sum()
    best = np.flatnonzero(errors == errors.min())
    edges = [rows[0].bin, *[r.bin + 1 for r in rows]]
    low, high = edges[best[0]], rows[best[-1]].bin if best[-1] < len(rows) else edges[-1]
    return float((low + high) / 2 * _BIN)


def filter_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and url_score of every row.

    The rules' verdicts label the training URLs, of which every fifth by hash sets the
    cutoff. If the rules accept or reject nothing, URLs without a rule are allowed. A null
    or empty URL scores 0. ``pages`` needs page_id and url; other columns are ignored.
    """
    matched = match_rules(pages.select("page_id", "url"), rules)
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    marked = matched.withColumns({"accepted": (F.col("rule_verdict") == "allow").cast("long"), "trains": ~held})
    scored = score_urls(marked)
    classes = marked.where("trains and url != ''").agg(F.count_distinct("accepted")).first()[0]
    cutoff = _cutoff(scored.where("not trains and accepted is not null")) if classes == 2 else -np.inf
    model = F.when(F.col("url_score") >= F.lit(float(cutoff)), "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", model).alias("verdict"), "url_score"
    )
