"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from genrecast.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    None,
    "",
    " ",
    "   ",
    "aaaaaaa",
    "th" * 500,
    "<s> a name </s><unk><0x41>",
    "▁x ▁",
    "日本語のテキスト " * 9,
    "\x00\x01\n\t\r\n é",
    "😀👩‍👩‍👧",
    "0123456789" * 30,
    "a  b   c" + " " * 70,
]


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as f:
        return token_counts.MergeCounter(f.read())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters that often join, with spaces and rare characters between."""
    draw = random.Random(3)
    return ODD + ["".join(draw.choices("ab etnoishr \n.,ABé中", k=draw.randrange(80))) for _ in range(5000)]


def test_counts_equal_the_library(counter, texts):
    library = SentencePieceProcessor(model_file=MODEL)
    assert counter.count(texts).tolist() == [len(library.encode(t or "")) for t in texts]


def test_long_texts_are_cut_without_a_trace(counter, texts, monkeypatch):
    whole = counter.count(texts)
    monkeypatch.setattr(token_counts, "WINDOW", 7)
    assert (counter.count(texts) == whole).all()


def test_count_tokens_of_odd_rows(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, "é", 6), (2, None, None), (3, "a b " * 3000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, MODEL).collect()
    assert found[:2] == [(1, 7, 2, False)] * 2
    assert [tuple(r) for r in found[2:4]] == [(None, 2, 1, False), (2, 0, 0, False)]
    assert found[4]["over_limit"] and found[4]["n_tokens"] == 6001
    assert token_counts.count_tokens(docs.where("false"), MODEL).count() == 0
