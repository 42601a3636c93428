"""Queries over the raw song file: reading, cleaning, splitting, profiling, terms.

Each function takes (spark, data_dir), where ``data_dir`` holds ``songs.parquet``
(and ``genres.parquet`` for validation), and returns a DataFrame without running
more than the small actions noted in its operator.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genrecast.operators import cleaning, label_errors, profiling, sampling, splitting, term_bayes, terms
from genrecast.operators.evaluation import confusion_counts as _confusion
from genrecast.operators.evaluation import per_class_f1 as _per_class
from genrecast.operators.evaluation import weighted_f1 as _weighted
from genrecast.plans.training import prepared
from genrecast.session import fresh_dir, written
from genrecast.sources import schemas
from genrecast.sources.delimited import read_delimited, write_delimited
from genrecast.sources.tables import read_genres
from genrecast.sources.tables import read_songs as _read_songs
from genrecast.sources.tables import table_path


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_songs(spark, table_path(data_dir, "songs"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_songs(songs(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.hash_split(clean(spark, data_dir))


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train side of the prepared split (written once per dataset and session)."""
    return prepared(spark, data_dir).train


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test side of the prepared split."""
    return prepared(spark, data_dir).test


# --- reading and cleaning -------------------------------------------------------


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record, typed by the declared schema."""
    return songs(spark, data_dir)


def preview_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw records by song_id (a top-k, not a full sort)."""
    return (
        songs(spark, data_dir)
        .select("song_id", "artist_name", "genre", "release_year")
        .orderBy("song_id")
        .limit(5)
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_records(songs(spark, data_dir))


def select_lyrics_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_lyrics_genre(songs(spark, data_dir))


def clean_songs_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


def clean_songs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_by_text(clean(spark, data_dir))


def cleaned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned_count(songs(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.label_conflicts(clean(spark, data_dir))


def validate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records breaking a training rule; write passed and quarantined tables.

    Returns the quarantine table as written: song_id and the broken rule names.
    """
    records = songs(spark, data_dir).dropDuplicates(["song_id"])
    genres = read_genres(spark, table_path(data_dir, "genres"))
    out = fresh_dir(spark, "validated_songs")
    checked = cleaning.song_issues(records, genres).withColumn("passed", F.size("issues") == 0)
    checked.write.partitionBy("passed").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where("not passed").select("song_id", "issues")


def repair_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean songs with the catalog's spelling of their genre, so that "Hip-Hop" is no class of its own.

    Matched songs and the quarantined rest are written as the two folders of one table.
    """
    matched = cleaning.match_catalog(clean(spark, data_dir), read_genres(spark, table_path(data_dir, "genres")))
    out = fresh_dir(spark, "repaired_songs")
    table = matched.withColumn("matched", F.col("catalog_genre").isNotNull())
    table.write.partitionBy("matched").parquet(out)
    return spark.read.schema(table.schema).parquet(out).select("song_id", "genre", "catalog_genre")


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written as delimited text with a header and read back as written."""
    out = fresh_dir(spark, "delimited_songs")
    write_delimited(clean(spark, data_dir), out)
    return read_delimited(spark, out, schemas.CLEAN_SONGS)


# --- splitting ------------------------------------------------------------------


def _split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of the clean songs' ids alone; copies of a record share their id."""
    return splitting.hash_split(cleaning.clean_ids(songs(spark, data_dir)))


def hash_split_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_ids(spark, data_dir).select("song_id", "bucket", "is_train")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.split_counts(_split_ids(spark, data_dir))


def random_split_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.random_split(clean(spark, data_dir)).select("song_id", "is_train")


def random_split_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded split of the two-column preparation: dedup full rows, keep
    (lyrics, genre), drop nulls, then ``randomSplit([0.8, 0.2], 42)`` on those columns.

    ``randomSplit`` assigns rows by partition, so the assignment repeats only under
    the same partition layout; the keyed hash split is the layout-independent one.
    """
    pairs = cleaning.select_lyrics_genre(cleaning.drop_duplicate_records(songs(spark, data_dir)))
    return splitting.random_split(pairs)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    table = prepared(spark, data_dir).table
    return splitting.split_leakage(table, written(splitting.train_lyrics(table), "train-lyrics"))


def split_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 split with no artist on both sides, written with lyrics as a table for each side."""
    records = cleaning.drop_duplicate_records(songs(spark, data_dir)).where("lyrics is not null and genre is not null")
    rows = written(records.select("song_id", "artist_name", "genre", "lyrics"), "artist-songs")
    split = splitting.split_by_group(rows)
    out = fresh_dir(spark, "artist_split")
    split.write.partitionBy("is_train").parquet(out)
    return spark.read.schema(split.schema).parquet(out).select("song_id", "artist_name", "genre", "is_train")


# --- class profile ---------------------------------------------------------------


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_classes(train(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_counts(train(spark, data_dir))


def class_avg_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_avg_length(train(spark, data_dir))


def min_class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.min_class_count(train(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_weights(train(spark, data_dir))


def class_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.attach_class_weights(train(spark, data_dir)).select("song_id", "genre", "weight")


def profile_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_profile(train(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_histogram(spark, train(spark, data_dir))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_quantiles(train(spark, data_dir))


def undersample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample_exact(train(spark, data_dir))


def undersample_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample_sampled(train(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label per class: rank by train count descending, ties by name, from 0.

    The window has no partition key but runs over the K-row class table only.
    """
    order = Window.orderBy(F.col("n_songs").desc(), F.col("genre"))
    return (
        profiling.class_counts(train(spark, data_dir))
        .withColumn("label", (F.row_number().over(order) - 1).cast("double"))
        .select("genre", "label", "n_songs")
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows indexed with the label indexer fitted on train, then decoded back."""
    indexer = StringIndexer(
        inputCol="genre", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip"
    ).fit(train(spark, data_dir))
    indexed = indexer.transform(test(spark, data_dir))
    back = IndexToString(inputCol="label", outputCol="decoded", labels=indexer.labels)
    return back.transform(indexed).select("song_id", "label", "decoded")


def nb_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """pi_c = ln((n_c + 1) / (N + K)) per label, as the naive Bayes model holds it."""
    everything = Window.partitionBy()
    return label_index(spark, data_dir).select(
        "label",
        "n_songs",
        F.log(
            (F.col("n_songs") + 1.0)
            / (F.sum("n_songs").over(everything) + F.count(F.lit(1)).over(everything))
        ).alias("pi"),
    )


# --- terms ------------------------------------------------------------------------


def tokenize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.tokenize(clean(spark, data_dir).select("song_id", "lyrics")).select("song_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.with_terms(clean(spark, data_dir).select("song_id", "lyrics")).select("song_id", "terms")


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_frequency(train(spark, data_dir), unique=True)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.document_frequency(train(spark, data_dir))


def _train_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = train(spark, data_dir)
    return terms.idf_weights(terms.document_frequency(tr), tr.count())


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_idf(spark, data_dir).select("term", "df", "idf")


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    idf = written(_train_idf(spark, data_dir), "term-idf")
    return terms.tfidf_terms(terms.term_frequency(test(spark, data_dir), unique=True), idf)


def top_terms_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.top_terms(train(spark, data_dir))


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.distinct_terms_estimate(train(spark, data_dir))


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.hashed_term_frequency(train(spark, data_dir))


def slot_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = train(spark, data_dir)
    return terms.slot_idf(spark, terms.hashed_term_frequency(tr), tr.count())


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = terms.document_frequency(train(spark, data_dir)).select("term")
    return terms.hash_collisions(vocab)


# --- exact-term naive Bayes --------------------------------------------------------


_TERM_MODELS: dict[tuple, term_bayes.TermBayesModel] = {}


def term_model(spark: SparkSession, data_dir: str) -> term_bayes.TermBayesModel:
    """Exact-term naive Bayes fitted on the train side, once per prepared dataset."""
    key = (spark.sparkContext.applicationId, prepared(spark, data_dir).path)
    if key not in _TERM_MODELS:
        tr = train(spark, data_dir)
        _TERM_MODELS[key] = term_bayes.fit(terms.term_frequency(tr, carry=("genre",), unique=True), tr)
    return _TERM_MODELS[key]


def nb_terms_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-term naive Bayes fitted on train, predicted for test rows of known genres."""
    model = term_model(spark, data_dir)
    known_genres = [g for g, _, _ in model.classes]
    known = test(spark, data_dir).where(F.col("genre").isin(known_genres))
    pred = term_bayes.predict(model, terms.term_frequency(known, unique=True), known)
    return known.select("song_id", "genre").join(pred, "song_id")


def find_wrong_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose genre is probably wrong, with the likelier one; spellings of a genre count as one."""
    matched = cleaning.match_catalog(clean(spark, data_dir), read_genres(spark, table_path(data_dir, "genres")))
    known = matched.where("catalog_genre is not null").select("song_id", F.col("catalog_genre").alias("genre"), "lyrics")
    return label_errors.likely_label_errors(written(known, "catalog-songs"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _confusion(nb_terms_predict(spark, data_dir))


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_class(nb_terms_predict(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weighted(nb_terms_predict(spark, data_dir))


# --- preparation job ------------------------------------------------------------------


def prepare_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and split the song file, write train and test, and return what was written."""
    return prepared(spark, data_dir).table


def unseen_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose genre never occurs in train: every model query leaves them out."""
    train_genres = train(spark, data_dir).select("genre").distinct()
    return test(spark, data_dir).join(train_genres, "genre", "left_anti").select("song_id", "genre")
