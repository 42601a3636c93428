"""DuckDB twins of the queries that SQL can state exactly.

Each ``<query>.sql`` file computes, over the input tables registered as views under
their names, the same rows as the query of that name. ``{stop_words}`` stands for
the English stop-word list as a SQL list literal.
"""

from __future__ import annotations

from importlib import resources

from genrecast.functions.text import english_stop_words


def stop_words_literal() -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words())
    return f"[{quoted}]"


def all_queries() -> dict[str, str]:
    folder = resources.files("genrecast.plans.sql")
    stops = stop_words_literal()
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8").replace("{stop_words}", stops)
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
