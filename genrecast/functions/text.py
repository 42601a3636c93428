"""Text rules: the minimum-length check on incoming lyrics and the stop-word list.

Whitespace for trimming is the Unicode White_Space set, so a no-break space or an
ideographic space at either end does not count towards the ten characters.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LYRICS_CHARS = 10
REJECT_MESSAGE = "Please provide at least 10 characters of lyrics."

# Unicode White_Space characters as one regex class (Java and RE2 syntax alike).
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
_LEADING_SPACE = rf"^{UNICODE_SPACE}*"

# The characters the tokenizer cuts at (Java's \s): space, tab, LF, VT, FF, CR.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"


def english_stop_words() -> list[str]:
    """Stop words removed before hashing, in their original order."""
    text = resources.files("genrecast.functions").joinpath("english_stop_words.txt").read_text(
        encoding="utf-8"
    )
    return [w for w in text.splitlines() if w and not w.startswith("#")]


def trimmed_length(text: Column) -> Column:
    """Characters left after removing leading and trailing Unicode whitespace.

    Both ends are measured with start-anchored matches (the tail on the reversed
    string), which stays linear even for very long runs of blanks. Null text gives null.
    """
    total = F.length(text)
    lead = F.length(F.regexp_extract(text, _LEADING_SPACE, 0))
    trail = F.length(F.regexp_extract(F.reverse(text), _LEADING_SPACE, 0))
    return F.when(text.isNotNull(), F.greatest(total - lead - trail, F.lit(0)))


def is_scorable(text: Column) -> Column:
    """True when lyrics are present and hold at least ten characters once trimmed."""
    return F.coalesce(text.isNotNull() & (trimmed_length(text) >= MIN_LYRICS_CHARS), F.lit(False))
