"""The document queries on a small folder of tables, each against a plain version of what it returns.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from genrecast.llm import queries

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}
HOSTS = ["a.net", "net", "example.net", "x.example.net", "example.com", "b.org", "notexample.com", "inet", "EXAMPLE.com"]
PATHS = ["", "/", "/en/a", "/de/", "/de", "/fr/x?q=/en/", "?u=/de/", "#/fr/"]
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def _documents() -> list[tuple]:
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Ärger", "ΣΑΣ", "C#", "a|b", "$5"]
    some = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", " \t\n", "one", "MIT License", "mit-license, Apache  LICENSE\n\nthe General Public license"]
    texts += [some(n) for n in (3, 4, 49, 50, 51, 90, 300, 3000)]
    texts += [texts[-2], texts[-2].upper(), texts[-2] + " tail", "again and again " * 30, "x y\n x y\nx y\n\n\n" * 9]
    texts += [f"{some(20)} {item} {some(20)}" for item in (ITEMS[0][1], ITEMS[1][1], ITEMS[0][1][:60])]
    texts += [some(rng.randrange(20, 200)) for _ in range(300)]
    return [(i * 3 + 1, t, ["aa", "bb", None][i % 3], ["s1", "s2", "S", None, "big", "big", "big"][i % 7]) for i, t in enumerate(texts)]


ITEMS = [
    ("i2", " ".join(f"q{i}" for i in range(30))),
    ("i10", " ".join(f"Q{i}!" for i in range(5, 18))),
    ("short", "ONE"),
    ("none", "--"),
    ("null", None),
]
DOCS = {i: (text or "", source) for i, text, _, source in _documents()}
URLS = [f"http://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "net/en/", "://", "x://a.net://b.org/fr/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("documents"))
    tables = {
        "documents": (_documents(), "doc_id long, text string, lang string, source string"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i in DOCS], "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id string, text string"),
        "pages": ([(i, u, f"<p>Page {i} &amp; more</p>") for i, u in enumerate(URLS)], "page_id long, url string, html string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{path}/{name}.parquet")
    return path


def _found(query, spark, folder, key="doc_id") -> dict:
    rows = query(spark, folder).collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows) == len(URLS if key == "page_id" else DOCS)
    return found


def _plain_words(text: str) -> list[str]:
    return PLAIN.findall((text or "").translate(UPPER))


def _places(words: list[str], phrase: list[str]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_held_out_documents(spark, folder):
    languages = _found(queries.document_languages, spark, folder)
    toxicity = _found(queries.document_toxicity, spark, folder)
    for i, (text, _) in DOCS.items():
        held_out = zlib.crc32(str(i).encode()) % 5 == 0
        assert languages[i].held_out == toxicity[i].held_out == held_out
        assert (languages[i].lang_pred == "und") == (not any(c.isalpha() for c in text))
        assert 0 <= languages[i].score <= 1 and 0 <= toxicity[i].score <= 1
        assert toxicity[i].predicted == (toxicity[i].score >= 0.5)


def test_license_scan(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, r in _found(queries.license_scan, spark, folder).items():
        words = _plain_words(DOCS[i][0])
        at = {label: _places(words, phrase.split()) for phrase, label in phrases.items()}
        starts = sorted(x for places in at.values() for x in places)
        labels = ",".join(sorted(label for label, places in at.items() if places))
        want = (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None, labels)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(","))


def test_benchmark_overlap(spark, folder):
    n_contaminated = 0
    for i, r in _found(queries.benchmark_overlap, spark, folder).items():
        words, hit, items = _plain_words(DOCS[i][0]), set(), set()
        for item, text in ITEMS:
            item_words = _plain_words(text)
            size = min(10, len(item_words))
            for k in range(len(item_words) - size + 1 if size else 0):
                for at in _places(words, item_words[k : k + size]):
                    hit.update(range(at, at + size))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), digest, bool(hit))
        n_contaminated += bool(hit)
    assert n_contaminated >= 4


def test_source_mix(spark, folder):
    size = {i: len(SPACED.findall(text)) for i, (text, _) in DOCS.items()}
    sources = sorted({s for _, s in DOCS.values()}, key=lambda s: (s is None, s))
    total = {s: sum(size[i] for i in DOCS if DOCS[i][1] == s) for s in sources}
    weight = {s: k % 3 + 1 for k, s in enumerate(sources)}
    target, open_sources = {}, set(sources)
    while True:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * total[s]}
        if not full:
            break
        target |= {s: 3 * total[s] for s in full}
        open_sources -= full
    target |= share
    taken = defaultdict(int)
    found = _found(queries.source_mix, spark, folder)
    for i, r in found.items():
        source = DOCS[i][1]
        assert (r.size, r.source_size) == (size[i], total[source]) and r.target == pytest.approx(target[source])
        rate = target[source] / total[source]
        assert r.taken in {size[i] * min(3, int(rate + k)) for k in (0, 1, 1e-9)}
        taken[source] += r.taken
    # One document holds a sixth of its source's words, so no draw can come much nearer.
    for source in sources:
        assert taken[source] == pytest.approx(target[source], rel=0.05)
    assert found == _found(queries.source_mix, spark, folder)


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, (text, _) in DOCS.items():
        words = SPACED.findall(text.translate(UPPER))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        before = dict(group)
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
        changed = before != group
    assert len(set(group.values())) < len(group) - 3
    for i, r in _found(queries.near_duplicate_groups, spark, folder).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])


def test_token_digests(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    found = _found(queries.token_digests, spark, folder)
    for i in sorted(DOCS):
        ids = np.array([*tokenizer.encode(DOCS[i][0], add_special_tokens=False).ids, queries.END_ID], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_document_quality(spark, folder):
    for i, r in _found(queries.document_quality, spark, folder).items():
        text = DOCS[i][0]
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        at = defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        repeated = {j for places in at.values() if len(places) > 1 for k in places for j in range(k, k + 3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_url_verdicts(spark, folder):
    for i, r in _found(queries.url_verdicts, spark, folder, "page_id").items():
        after = (URLS[i] or "").partition("://")[2]
        host = re.split(r"[/?#]", after)[0]
        path = re.split(r"[?#]", after[len(host) :])[0]
        host = host.translate(UPPER)
        fits = [(h, p) for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, key=lambda rule: len("".join(rule)), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and "".join(best))
        assert r.verdict == RULES[best] if best else r.verdict in ("allow", "block")


def test_page_texts(spark, folder):
    for i, r in _found(queries.page_texts, spark, folder, "page_id").items():
        assert r.url == URLS[i] and r.text == f"Page {i} & more" and r.n_chars == len(r.text)
