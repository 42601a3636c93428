"""Splits by artist, wrong genres and explained answers. Made-up songs where the tests build their own."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from genrecast.operators.label_errors import class_probabilities, likely_label_errors
from genrecast.operators.splitting import split_by_group
from genrecast.plans import requests, songs

SONGS = "song_id long, artist_name string, genre string, lyrics string"


def _balanced(rows) -> None:
    """No artist on both sides, and each genre of 200 songs or more near 80/20."""
    sides, genres = defaultdict(set), defaultdict(list)
    for r in rows:
        sides[r.artist_name].add(r.is_train)
        genres[r.genre].append(r.is_train)
        genres[None].append(r.is_train)
    assert all(len(s) == 1 for a, s in sides.items() if a is not None)
    for own in genres.values():
        if len(own) >= 200:
            assert abs(sum(own) / len(own) - 0.8) <= 0.01 + 0.5 / math.sqrt(len(own))


def test_artists_stay_on_one_side(spark, data_root):
    found = songs.split_by_artist(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == songs.clean(spark, f"{data_root}/sf0.01").count()
    _balanced(found)


def test_split_of_skewed_artists_repeats(spark):
    draw = random.Random(4)
    names = ["big"] * 140 + [f"mid{i}" for i in range(30) for _ in range(20)] + [None] * 60 + [f"x{i}" for i in range(400)]
    rows = [(i, a, "pop" if a == "big" or draw.random() < 0.6 else "jazz", "la") for i, a in enumerate(names)]
    table = spark.createDataFrame(rows, SONGS)
    once, again = (split_by_group(t).collect() for t in (table, table.repartition(5)))
    _balanced(once)
    assert sorted(once) == sorted(again)
    assert split_by_group(table.limit(0)).count() == 0


def test_swapped_genres_are_found(spark):
    draw = random.Random(2)
    words = {"pop": "love heart baby dance night", "blues": "train whiskey river sorrow road", "jazz": "moon swing velvet smoke piano"}
    rows = []
    for i in range(300):
        genre = draw.choice(list(words))
        text = " ".join(draw.choices(words[genre].split() + ["and", "song", "sing"], k=30))
        rows.append((i, None, genre, text))
    swapped = {i: ("blues" if rows[i][2] == "pop" else "pop") for i in range(0, 300, 30)}
    table = spark.createDataFrame([(i, a, swapped.get(i, g), t) for i, a, g, t in rows], SONGS)
    found = {r.song_id: r for r in likely_label_errors(table).collect()}
    assert set(found) == set(swapped)
    assert all(r.likely_genre == rows[i][2] and r.probability > 0.9 for i, r in found.items())


def test_own_fold_does_not_judge_a_song(spark):
    """Probabilities against naive Bayes counted in plain Python on the other folds."""
    draw = random.Random(9)
    rows = [(i, None, draw.choice("ab"), " ".join(draw.choices("red green blue grey".split(), k=6))) for i in range(40)]
    table = spark.createDataFrame(rows, SONGS)
    folds = {r.song_id: r.fold for r in table.select("song_id", (songs.splitting.md5_bucket(F.col("song_id")) % 4).alias("fold")).collect()}
    for r in class_probabilities(table).collect():
        rest = [x for x in rows if folds[x[0]] != folds[r.song_id]]
        vocabulary = {w for x in rest for w in x[3].split()}
        odds = {}
        for c in {x[2] for x in rest}:
            own = Counter(w for x in rest if x[2] == c for w in x[3].split())
            score = math.log((sum(x[2] == c for x in rest) + 1) / (len(rest) + 2))
            for w in rows[r.song_id][3].split():
                score += math.log((own[w] + 1) / (sum(own.values()) + len(vocabulary))) if w in vocabulary else 0
            odds[c] = math.exp(score)
        assert {x.c: x.p for x in r.chances} == pytest.approx({c: o / sum(odds.values()) for c, o in odds.items()})


def test_explanations_equal_plain_counts(spark, sf_small):
    found = defaultdict(list)
    for r in requests.explain_answers(spark, sf_small).orderBy("request_id", "rank").collect():
        found[r.request_id].append((r.term, r.weight))
        assert r.rank == len(found[r.request_id])
    tf = songs.terms.term_frequency(songs.train(spark, sf_small), carry=("genre",)).where("term != ''").collect()
    per, each, size = Counter(), Counter(), Counter()
    for r in tf:
        per[r.genre, r.term] += r.tf
        each[r.term] += r.tf
        size[r.genre] += r.tf
    predicted = {r.request_id: r.genre_prediction for r in requests.score_songs_batch(spark, sf_small).collect()}
    own = defaultdict(dict)
    for r in songs.terms.term_frequency(requests.first_requests(spark, sf_small), "request_id").collect():
        own[r.request_id][r.term] = r.tf
    for request, g in predicted.items():
        weigh = lambda t, n: round(n * math.log((per[g, t] + 1) / (each[t] * size[g] / sum(size.values()) + 1)), 6)
        best = sorted((-weigh(t, n), t) for t, n in own[request].items() if t and each[t])
        want = [(t, -w) for w, t in best if w < 0][:5]
        assert [w for _, w in found[request]] == pytest.approx([w for _, w in want], abs=2e-6)
