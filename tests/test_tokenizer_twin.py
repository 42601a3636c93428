"""The SQL form of the tokenizer and stop-word rule equals MLlib's, on random strings."""

from __future__ import annotations

import random

import duckdb

from genrecast.operators import terms
from genrecast.plans.sql import stop_words_literal

ALPHABET = ["a", "B", "é", "Ø", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "'", ",", "the", "The", "DON'T"]


def _random_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    texts = ["", " ", "\n", "a", " a", "a ", "\xa0"]
    for _ in range(n):
        texts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return texts


def test_sql_terms_equal_mllib_terms(spark):
    texts = _random_texts(600)
    df = spark.createDataFrame(list(enumerate(texts)), "song_id long, lyrics string")
    got = {r.song_id: (r.tokens, r.terms) for r in terms.stop_word_remover().transform(terms.tokenize(df)).collect()}

    con = duckdb.connect()
    con.execute("create table t (song_id bigint, lyrics varchar)")
    con.executemany("insert into t values (?, ?)", list(enumerate(texts)))
    sql = """
    with tok as (
      select song_id,
             case
               when lyrics = '' then ['']
               when regexp_replace(lower(lyrics), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' then []::varchar[]
               else regexp_split_to_array(regexp_replace(lower(lyrics), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]')
             end as tokens
      from t
    )
    select song_id, tokens, list_filter(tokens, lambda w: not list_contains({stops}, lower(w))) as terms from tok
    """.replace("{stops}", stop_words_literal())
    want = {r[0]: (list(r[1]), list(r[2])) for r in con.execute(sql).fetchall()}
    assert got == want
