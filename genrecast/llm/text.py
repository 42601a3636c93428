"""Column expressions and small helpers shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII that is neither a digit nor a lower-case letter separates words.
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = r"[\x20\x09-\x0D]"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Lower-cased runs of digits, a-z and non-ASCII characters; null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def grams(words: str, k: int) -> Column:
    """A 64-bit hash for every run of ``k`` consecutive words of the array column ``words``."""
    first = F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(0)))
    return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(words, i + j) for j in range(1, k)]))
