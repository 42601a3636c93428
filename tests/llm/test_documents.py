"""Document operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from genrecast.llm import decontamination, language, licenses, mixing, pages, quality, simhash, token_files, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, extra string"
ODD = [None, "", " \n\t", "one", "Éa éa ÉA", "a b " * 3000, "MIT License", "a  b\n\n c  "]


def _docs(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, None) for i, t in enumerate(texts)], DOCS)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _sentence(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(n))


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(1)
    items = [_sentence(rng, n) for n in (30, 10, 12, 3, 1)] + [None, ""]
    texts = ODD + [f"{_sentence(rng, 20)} {items[i][a:]} {_sentence(rng, 5)}" for i in range(5) for a in (0, 4, 40)]
    texts += [items[0].upper(), " ".join(items[1].split()[:9])]
    items.append("ΑΣ Β " * 5)
    texts.append("ΑΣ.Β " * 5)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    windows = {}
    for i, t in enumerate(items):
        w = _words(t)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[j : j + 10]), set()).add(str(i))
    for r in decontamination.find_benchmark_passages(_docs(spark, texts), benchmark).collect():
        w, hit, found = _words(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))


def test_document_with_a_whole_benchmark(spark):
    """Made-up words: every word of a long document is in some item, as are most of its hashes."""
    words = [f"w{i}" for i in range(50_000)]
    items = [(str(i), " ".join(words[i : i + 100])) for i in range(0, len(words), 100)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    (found,) = decontamination.find_benchmark_passages(_docs(spark, [" ".join(words)]), benchmark).collect()
    assert (found.n_hit, found.n_items) == (len(words), len(items))


def test_license_places_and_labels(spark):
    texts = ODD + [
        "Under the MIT  license. mit License! General Public License",
        "licensed under the gnu old General Public License",
        "Licensed under CC BY-NC 4.0.",
        "mit or license",
    ]
    rows = {r.doc_id: r for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    n = len(ODD)
    assert len(rows) == len(texts)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (3, 2, 6, ["gpl", "mit"])
    assert rows[n + 1].labels == ["gpl"] and rows[n + 2].labels == ["cc-by-nc"] and rows[n + 2].n_base == 0
    assert rows[n + 3].labels == [] and rows[n + 3].first_word is None and rows[0].n_words == 0


def test_notices_with_one_changed_word(spark):
    texts = {"Licensed under the Creative Commons Attribution": ["cc-by"], "licensed under a Creative Uncommon Attribution": []}
    texts |= {"licensed now under CC BY 4.0": ["cc-by"], "licensed under CC BY-SA 4.0": ["cc-by-sa"], "under a creative licensed": []}
    for notice, (label, told) in licenses.NOTICES.items():
        words = notice.split()
        i = next(i for i, w in enumerate(words) if 0 < i and w not in told)
        for changed in ([*words[:i], "changed", *words[i + 1 :]], [*words[:i], "added", *words[i:]], words[:i] + words[i + 1 :]):
            texts[" ".join(["some", *changed, "text"])] = [label]
    found = {r.doc_id: r.labels for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    for i, (text, labels) in enumerate(texts.items()):
        base = {label for phrase, label in licenses.BASE_PHRASES.items() if phrase in text.lower()}
        assert found[i] == sorted(base.union(labels)), text


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices("ab#c", k=40)) + "\nx y\nx y\n \n" for _ in range(20)]
    for r in quality.measure(_docs(spark, texts)).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        at = {}
        for i in range(len(w) - 2):
            at.setdefault(tuple(w[i : i + 3]), []).append(i)
        repeated = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 3)}
        want = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == want


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 300), (3, 300), (10, 900), (40, 5000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    got = rows.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.0125).alias("p")).collect()
    for r in got:
        exact = sum(math.comb(r.n, j) * 0.0125**j * 0.9875 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(exact if r.k < r.n * 0.0125 else 1.0, rel=1e-2)


def test_certified_cutoffs_need_enough_labels(spark):
    rng = random.Random(3)
    good = [_sentence(rng, 60) for _ in range(700)]
    docs = _docs(spark, good + [g.replace(" ", "%%% ") for g in good[:50]])
    labels = docs.select("doc_id", (F.col("doc_id") < 700).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == set(range(700))
    few = quality.apply_quality_rules(docs, labels.where("doc_id % 10 = 0")).where("kept").count()
    assert few == 750


def test_certified_cutoffs_catch_the_most_bad_documents(spark):
    # One good document lies far out, beyond all bad ones but one.
    shares = [(1, 0.0)] * 2000 + [(1, 0.5)] + [(0, 0.3)] * 100 + [(0, 0.9)]
    rows = [("en", good, share, 0.0, 0.0, 0.0) for good, share in shares]
    measured = spark.createDataFrame(rows, ["lang", "quality", *quality.SHARES])
    (found,) = quality.certify_cutoffs(measured, "lang", "quality").collect()
    assert list(found.cutoffs) == ["symbol_share"] and found.cutoffs["symbol_share"] < 0.3


def test_mix_reaches_targets(spark):
    sizes = {"a": 400, "b": 3000, None: 600}
    docs = spark.createDataFrame(
        [(i, "w " * 5, "en", s, None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], DOCS
    )
    planned = mixing.plan_copies(docs)
    rows = planned.groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies")).collect()
    # Weights 1, 2, 3 of 20,000 words; the source without a name stops at three times its size.
    want = {"a": 11000 / 3, "b": 22000 / 3, None: 9000.0}
    for source, target, taken, most in rows:
        assert target == pytest.approx(want[source]) and abs(taken - target) < 0.1 * target and most <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == planned.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("spread", [2, 6, 64])
def test_near_links_connect_like_all_pairs(spread):
    rng = np.random.default_rng(spread)
    flips = rng.integers(0, 64, (700, spread)).astype(np.uint64)
    points = np.unique(rng.integers(0, 2**63, 5).astype(np.uint64)[rng.integers(0, 5, 700)] ^ np.bitwise_xor.reduce(np.uint64(1) << flips, 1))

    def roots(near):
        label = np.arange(len(points))
        while True:
            new = np.where(near, label[None, :], len(points)).min(1)
            if (new == label).all():
                return label
            label = new

    links = np.searchsorted(points, simhash.near_links(points, 4))
    found = np.eye(len(points), dtype=bool)
    found[links[:, 0], links[:, 1]] = found[links[:, 1], links[:, 0]] = True
    assert (roots(found) == roots(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)).all()


def test_near_duplicate_groups(spark):
    rng = random.Random(4)
    long = _sentence(rng, 800)
    texts = ODD + [long, long.upper(), long + " end", _sentence(rng, 800)]
    rows = {r.doc_id: r for r in simhash.group_near_duplicates(_docs(spark, texts)).collect()}
    bits = [simhash.fingerprint(t) for t in texts]
    n = len(ODD)
    assert rows[0].component_id == rows[1].component_id == rows[2].component_id == 0 and bits[0] == 0
    assert rows[n + 1].component_id == rows[n + 2].component_id == n and rows[n + 3].component_id == n + 3


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + [" lead", "x \n y", "tab\t z", "<|endoftext|> it's 42,000 €", "a  <|endoftext|>  b<|endoftext|><|endoftext|> c", "\x1c a \x85 b"]
    token_files.write_tokens(_docs(spark, texts), f"{scratch}/tokens", path, 2)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)


def test_packed_ids_of_all_lengths():
    ids = np.random.default_rng(0).integers(0, 2**32, 70_000).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(5)
    rows = [(i, _sentence(rng, 40, "abcdef" if i % 2 else "uvwxyz"), "xx" if i % 2 else "yy", None, None) for i in range(100)]
    model = language.train_language_model(spark.createDataFrame(rows[:60], DOCS))
    odd = [(1000 + i, t, None, None, None) for i, t in enumerate([None, "", "12 34", "abc fed"])]
    found = {r.doc_id: r.lang_pred for r in language.detect_language(spark.createDataFrame(rows[60:] + odd, DOCS), model).collect()}
    assert all(found[i] == lang for i, _, lang, *_ in rows[60:])
    assert [found[1000 + i] for i in range(4)] == ["und", "und", "und", "xx"]


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    texts = [_sentence(rng, 100) for _ in range(400)]
    texts = [t if i % 4 else t[:200] + " grumblefish " + t[200:] for i, t in enumerate(texts)]
    docs = _docs(spark, texts + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 98 and len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_depends_on_the_text_alone(spark):
    """A text scores the same alone, after other texts, and wherever its row lies."""
    rng = random.Random(8)
    texts = [_sentence(rng, 60) + " grumblefish" * (i % 3 == 0) for i in range(120)]
    model = toxicity.ToxicityModel(texts, [int(i % 3 == 0) for i in range(120)])
    new = [_sentence(rng, rng.randrange(1, 80), "abcdefgh") for _ in range(60)]
    score = lambda some, parts: {
        r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, some).repartition(parts), model).collect()
    }
    one, many = score(new, 1), score(new, 7)
    assert one == pytest.approx(many, abs=1e-5)
    assert score(new[-1:], 1)[0] == pytest.approx(one[len(new) - 1], abs=1e-5)


def test_network_gradients():
    net, rng = toxicity._Network(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y = rng.normal(size=(5, 4, 2)), np.array([0.0, 1, 1, 0])
    loss = lambda: np.mean(np.logaddexp(0, -(2 * y - 1) * net.logits(x)))
    for k, g in net.gradients(x, y).items():
        at = tuple(0 for _ in g.shape)
        old, values = net.p[k][at], []
        for step in (1e-4, -1e-4):
            net.p[k][at] = old + step
            values.append(loss())
        net.p[k][at] = old
        assert (values[0] - values[1]) / 2e-4 == pytest.approx(g[at], abs=1e-4)


def test_main_text_without_furniture(spark):
    def page(i, body):
        return (
            f"<html><head><title>t</title></head><body><nav><a>m{i}</a></nav><div class='side-notice notice'>n{i}</div>"
            f"{body}<div id=comments><p>c{i}</p></div><div>Always here</div><footer>f</footer></body>"
        )

    bodies = [f"<article><h1>T{i}</h1><p>a &amp; <b>b</b>\n c<p>x{i}<script>var a='</p>'</script></article>" for i in range(12)]
    bodies += ["", "<div><p>bare</div>"]
    rows = [(i, f"http://h{i // 13}.x/", page(i, b)) for i, b in enumerate(bodies)] + [(99, None, None)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"T{i}\n\na & b c\n\nx{i}" for i in range(12))
    assert got[12] == "" and got[13].startswith("bare") and got[99] == ""


def test_form_around_a_story():
    """A page inside one form keeps its story, without the labels; a form to fill in goes."""
    story = "".join(f"<p>Paragraph {i} of a story that is long enough to be one.</p>" for i in range(8))
    page = f"<body><form action=/><h1>Title</h1>{story}<label>Your name</label><input></form><form><p>Sign up here</p></form>"
    kept = [text for _, text, marked in pages.page_blocks(page) if not marked]
    assert kept == ["Title", *(f"Paragraph {i} of a story that is long enough to be one." for i in range(8))]


def test_text_after_an_open_head_and_empty_svg():
    page = "<html><head><meta charset=utf-8><title>t</title><style>p{}</style><body><p>a<svg class='x'/></p><p>b</p><svg><text>c</text></svg><p>d"
    assert [text for _, text, _ in pages.page_blocks(page)] == ["a", "b", "d"]
    assert [text for _, text, _ in pages.page_blocks("<head><link href=x><p>a")] == ["a"]


def test_marks_leave_the_article():
    kept = lambda page: [text for _, text, marked in pages.page_blocks(page) if not marked]
    story = "<article><header class='entry-header header'><h1>a</h1></header><div class='article-header'>b</div><p>c</p></article>"
    for around in ("site has-sidebar", "sidebar"):
        assert kept(f"<div class='{around}'>{story}</div><div class=sidebar>d</div>") == ["a", "b", "c"]
    card = "<aside class=related><article>e</article></aside>"
    assert kept(f"<form><main>{'long ' * 9}{card}</main></form>") == [("long " * 9).strip()]


def _texts(spark, many, parts=3):
    """The main text of each of ``many`` pages of one host."""
    rows = [(i, "http://x.y/", page) for i, page in enumerate(many)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
    return {r.page_id: r.text for r in pages.extract_main_text(table).collect()}


def test_text_of_most_pages_is_furniture(spark):
    page = lambda i: f"<div class=top>Home Shop</div><div><p>story {i}</p></div>"
    few = _texts(spark, [page(0), None, "", page(1), "<div><p>without a menu</p></div>", page(2), page(3)])
    assert few == {0: "story 0", 1: "", 2: "", 3: "story 1", 4: "without a menu", 5: "story 2", 6: "story 3"}
    assert set(_texts(spark, [page(1)] * 12).values()) == {"Home Shop\n\nstory 1"}


def test_story_beside_article_cards(spark):
    story = lambda i: f"{i} long story " * 20
    cards = lambda i: "".join(f"<article><h3>card {i} {j}</h3></article>" for j in range(3))
    plain = [f"<div><p>{story(i)}</p></div><div>{cards(i)}</div>" for i in range(5)]
    assert _texts(spark, plain)[2] == story(2).strip()
    framed = [f"<main><h1>t{i}</h1><article><p>{story(i)}</p></article></main><div>latest {i}</div>" for i in range(5)]
    found = _texts(spark, framed + [plain[2]])
    assert found[2] == f"t2\n\n{story(2).strip()}"
    assert found[5].startswith(story(2).strip())


def test_repeated_groups_fold():
    """A page of many headings with paragraphs has few fields, and long pages align at once."""
    fields, places = pages.fold(list("ahpphphpppz"))
    assert fields == list("ahpz") and places == [0, 1, 2, 2, 1, 2, 1, 2, 2, 2, 3]
    began = time.monotonic()
    page = lambda i: "".join(f"<h2>{i} {j}</h2><p>{j}</p>" + "<ul><li>x</ul>" * (j % 7 == i) for j in range(5000))
    shapes = [pages.fold([path for path, *_ in pages.page_blocks(page(i))])[0] for i in (0, 1)]
    read = time.monotonic()
    wrapper = pages.align(*shapes)
    assert time.monotonic() - read < 1 and read - began < 20
    assert len(wrapper) < 60 and -1 not in pages.locate(shapes[1], wrapper)


def test_optional_notice_and_generated_names(spark):
    """A notice on few pages is fixed in its own field, whatever the names that a tool gave the elements."""
    page = lambda i: (
        f"<body><div class='css-{i}x{i} sc-aB{i}'>" + "<p>Delivery is late this week</p><hr>" * (i % 8 == 0)
        + f"<h1 class=t{i}>Title {i}</h1>" + "".join(f"<p>{i} paragraph {j} of the page</p>" for j in range(1 + i % 3)) + "</div>"
    )
    want = {i: "\n\n".join([f"Title {i}", *(f"{i} paragraph {j} of the page" for j in range(1 + i % 3))]) for i in range(60)}
    assert _texts(spark, map(page, range(60))) == _texts(spark, map(page, range(60)), 11) == want


def test_url_rules_and_model(spark):
    rule = urls.UrlRule
    rules = [rule("net", "/", False), rule("x.net", "/en/", True)]
    listed = ["http://A.x.NET/en/1?q", "http://x.net/de", "http://notx.net", "ftp", None, "a://b://c/d#e"]
    many = [f"http://x.net/en/good{i}" for i in range(200)] + [f"http://x.net/spam{i}" for i in range(200)]
    other = ["http://y.com/en/good5", "http://y.com/spam5"]
    df = spark.createDataFrame(list(enumerate(listed + many + other)), "page_id long, url string")
    r = {x.page_id: x for x in urls.filter_urls(df, rules).collect()}
    assert (r[0].host, r[0].path, r[0].rule, r[0].verdict) == ("a.x.net", "/en/1", "x.net/en/", "allow")
    assert r[1].rule == "net/" and r[2].rule is None and (r[3].host, r[4].path) == ("", "") and r[5].host == "b:"
    assert [r[406].verdict, r[407].verdict] == ["allow", "block"]


def test_url_scores_are_exact(spark):
    rng = random.Random(7)
    listed = ["http://x/" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789é", k=40)) for _ in range(2000)]
    rows = [(u, i % 2, i % 5 > 0) for i, u in enumerate(listed)]
    counts = [{}, {}]
    parts = lambda u: [(k, ("\0" * 4 + u)[i + 4 - k : i + 4], c) for i, c in enumerate(u) for k in range(5)]
    for u, accepted, trains in rows:
        for k, context, c in parts(u) if trains else []:
            for key in ((k, context), (k, context, c)):
                counts[accepted][key] = counts[accepted].get(key, 0) + 1
    got = {r.url: r.url_score for r in urls.score_urls(spark.createDataFrame(rows, "url string, accepted long, trains boolean")).collect()}
    for u in listed[:200]:
        total = 0.0
        for sign, n in zip((-1, 1), counts):
            for k, context, c in parts(u):
                p = (n.get((k, context, c), 0) + 2 * (p if k else 1 / 256)) / (n.get((k, context), 0) + 2)
                total += sign * math.log(p) if k == 4 else 0
        assert got[u] == pytest.approx(total / len(u), abs=1e-9)
