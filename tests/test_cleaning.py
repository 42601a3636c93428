"""Cleaning, validation and the delimited-text round trip on hand-made rows."""

from __future__ import annotations

from genrecast.operators import cleaning
from genrecast.sources import schemas
from genrecast.sources.delimited import read_delimited, write_delimited

SONGS = "song_id long, artist_name string, track_name string, release_year int, genre string, lyrics string"
# Made-up song records covering the dirty cases of a raw export.
ROWS = [
    (1, "a", "t1", 2000, "pop", "same words"),
    (1, "a", "t1", 2000, "pop", "same words"),
    (2, "b", "t2", 2001, "pop", "same words"),
    (3, "c", "t3", 2002, "pop", None),
    (4, "d", "t4", 2003, None, "no genre"),
    (5, "e", "t5", 0, "rock", ""),
    (6, None, None, None, "rock", " "),
    (7, "f", "t7", 1999, "Pop", "same words"),
]


def test_clean_keeps_one_row_per_record_and_drops_missing(spark):
    df = spark.createDataFrame(ROWS, SONGS)
    got = sorted(tuple(r) for r in cleaning.clean_songs(df).collect())
    assert got == [
        (1, "pop", "same words"),
        (2, "pop", "same words"),
        (5, "rock", ""),
        (6, "rock", " "),
        (7, "Pop", "same words"),
    ]


def test_clean_by_text_keeps_lowest_key_and_count(spark):
    clean = cleaning.clean_songs(spark.createDataFrame(ROWS, SONGS))
    got = sorted(tuple(r) for r in cleaning.clean_by_text(clean).collect())
    assert got == [
        (1, "pop", "same words", 2),
        (5, "rock", "", 1),
        (6, "rock", " ", 1),
        (7, "Pop", "same words", 1),
    ]


def test_cleaned_count_one_pass(spark):
    r = cleaning.cleaned_count(spark.createDataFrame(ROWS, SONGS)).first()
    assert (r.n_raw, r.n_distinct, r.n_clean) == (8, 7, 5)


def test_full_row_dedup_keeps_null_rows(spark):
    assert cleaning.drop_duplicate_records(spark.createDataFrame(ROWS, SONGS)).count() == 7


def test_label_conflicts(spark):
    clean = cleaning.clean_songs(spark.createDataFrame(ROWS, SONGS))
    got = [tuple(r) for r in cleaning.label_conflicts(clean).collect()]
    assert got == [("same words", ["Pop", "pop"], 3)]


def test_song_issues_in_rule_order(spark):
    df = spark.createDataFrame(ROWS, SONGS).dropDuplicates(["song_id"])
    genres = spark.createDataFrame([("pop", "Pop", 1, "#000000"), ("rock", "Rock", 2, "#ffffff")], schemas.GENRES)
    checked = cleaning.song_issues(df, genres)
    passed, bad = checked.where("size(issues) = 0"), checked.where("size(issues) > 0")
    got = {r.song_id: r.issues for r in bad.collect()}
    assert got == {
        3: ["null_lyrics"],
        4: ["short_lyrics", "null_genre"],
        5: ["blank_lyrics"],
        6: ["blank_lyrics"],
        7: ["unknown_genre"],
    }
    assert sorted(r.song_id for r in passed.collect()) == [1, 2]
    assert passed.drop("issues").columns == df.columns


def test_delimited_round_trip_is_exact(spark, scratch):
    # Made-up values that break naive CSV settings.
    values = [
        "line\nbreak", 'quote " and, comma', "  outer  ", "", " ", "back\\slash",
        "cr\r\nlf\rcr", "nb sp é\t", '""', "\\N", "trail\n", "null", None, "\t lead tab",
    ]
    rows = [(i, f" g{i} ", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.CLEAN_SONGS)
    write_delimited(df, f"{scratch}/out")
    back = read_delimited(spark, f"{scratch}/out", schemas.CLEAN_SONGS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_genres_find_their_catalog_spelling(spark):
    # Made-up spellings.
    want = {"Hip-Hop ": "hip hop", " rock": "rock", "hiphop": None, "Rock": "Rock", "ROCK": "Rock", "hip\u00a0 -hop": "hip hop", "": None}
    songs = spark.createDataFrame(list(enumerate(want)), "song_id long, genre string")
    genres = spark.createDataFrame([("hip hop",), ("rock",), ("Rock",)], "genre string")
    got = {r.genre: r.catalog_genre for r in cleaning.match_catalog(songs, genres).collect()}
    assert got == want | {" rock": "Rock"}
