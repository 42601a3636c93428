"""Preparing the song file and fitting the ensemble, once per dataset and session.

``prepare`` cleans and splits the raw song file and writes the result as a Parquet
table partitioned by side, in the cluster's shared folder; later stages read that
table back, so their lineage starts at a written table and survives lost executors.
``Trained`` fits the feature stages on the train side, writes its term counts
and trains each model on first use, saving every fitted object. Both are memoised
per (application, input, settings), so the many queries over one dataset fit once.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.operators.cleaning import clean_songs
from genrecast.operators.evaluation import weighted_f1
from genrecast.operators.features import feature_pipeline, labels_of, text_stages
from genrecast.operators.models import ModelParams, fit_gbt_ovr, fit_lr, fit_nb, fit_rf
from genrecast.operators.profiling import attach_class_weights
from genrecast.operators.scoring import add_votes
from genrecast.operators.splitting import hash_split
from genrecast.session import fresh_dir
from genrecast.sources import artifacts
from genrecast.sources.model_store import ModelStore
from genrecast.sources.tables import read_songs, table_path

log = logging.getLogger("genrecast")
PREPARED_SCHEMA = "song_id bigint, genre string, lyrics string, is_train boolean"
_LOCK = threading.RLock()
_MEMO: dict[tuple, object] = {}


def _memo_key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId, *parts)


@dataclass
class Prepared:
    """The cleaned, split song table as written."""

    path: str
    table: DataFrame

    @property
    def train_path(self) -> str:
        """The train table: the ``is_train=true`` folder of the written split."""
        return f"{self.path}/is_train=true"

    @property
    def test_path(self) -> str:
        """The test table: the ``is_train=false`` folder of the written split."""
        return f"{self.path}/is_train=false"

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("is_train")).drop("is_train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(~F.col("is_train")).drop("is_train")


def prepare(spark: SparkSession, songs_path: str, out_dir: str, fmt: str = "parquet") -> Prepared:
    """Read, clean, split and write the song file; log counts after cleaning and per side.

    The split is written in one pass as a table partitioned by side, so the train and
    the test table are its two folders (see ``Prepared.train_path``/``test_path``).
    """
    split = hash_split(clean_songs(read_songs(spark, songs_path, fmt))).drop("bucket")
    # Lyrics are most of what is written, and Zstandard packs text tighter than Spark's default does.
    split.write.mode("errorifexists").option("compression", "zstd").partitionBy("is_train").parquet(out_dir)
    table = spark.read.schema(PREPARED_SCHEMA).parquet(out_dir)
    counts = {r["is_train"]: r["n"] for r in table.groupBy("is_train").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info(
        "cleaned rows: %d (train %d, test %d)",
        sum(counts.values()), counts.get(True, 0), counts.get(False, 0),
    )
    return Prepared(out_dir, table)


def _version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file under ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(mark)).first())


def prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """The split song table of ``data_dir``, written again only if the song file changed."""
    songs_path = table_path(data_dir, "songs")
    key = _memo_key(spark, "prepared", songs_path, _version(spark, songs_path))
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = prepare(spark, songs_path, fresh_dir(spark, "prepared"))
        return _MEMO[key]


@dataclass
class Ensemble:
    """Fitted feature stages and the three voting models, with where they are saved."""

    features: PipelineModel
    gbt: object
    lr: object
    nb: object
    root: str

    @property
    def labels(self) -> list[str]:
        return labels_of(self.features)

    @property
    def version(self) -> str:
        """The name of the folder in which it is saved."""
        return self.root.rstrip("/").rsplit("/", 1)[-1]

    @property
    def text_model(self) -> PipelineModel:
        return text_stages(self.features)

    @classmethod
    def load(cls, root: str) -> "Ensemble":
        """Reads saved stages and models; no fitting code is involved."""
        parts = {name: artifacts.load(root, name) for name in ("features", "gbt", "lr", "nb")}
        return cls(root=root, **parts)

    def save(self, root: str) -> None:
        """Writes all parts under ``root``, from where :meth:`load` reads them."""
        for name in ("features", "gbt", "lr", "nb"):
            artifacts.save(getattr(self, name), root, name)

    def featurize(self, df: DataFrame) -> DataFrame:
        """Label and TF-IDF vector of labelled rows; rows of unseen classes are skipped."""
        return self.features.transform(df)

    def predict(self, featurized: DataFrame) -> DataFrame:
        return add_votes(featurized, self.gbt, self.lr, self.nb)


class Trained:
    """Feature stages and models of one dataset, each fitted on first use and saved.

    Every part is fitted once from the same written term counts and saved under
    ``root/<part>``, so a saved ensemble can be loaded by :meth:`Ensemble.load`.
    """

    def __init__(self, spark: SparkSession, prep: Prepared, params: ModelParams, root: str):
        self.spark = spark
        self.prep = prep
        self.params = params
        self.root = root
        self._parts: dict[str, object] = {}
        self._locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)
        self.seconds: dict[str, float] = {}  # that each model took to fit

    def _get(self, name: str, make):
        with _LOCK:
            own = self._locks[name]
        with own:  # other parts can be made at the same time
            if name not in self._parts:
                self._parts[name] = make()
            return self._parts[name]

    @property
    def _term_counts(self) -> tuple[PipelineModel, DataFrame]:
        """The stages up to the hashed term counts, and (song_id, label, raw_features) of the train side.

        The counts are written, so that the lyrics are cut into terms only once.
        """

        def make():
            *stages, _ = feature_pipeline().getStages()
            model = Pipeline(stages=stages).fit(self.prep.train)
            path = f"{self.root}/train_counts"
            model.transform(self.prep.train).select("song_id", "label", "raw_features").write.mode("errorifexists").parquet(path)
            return model, self.spark.read.parquet(path)

        return self._get("term_counts", make)

    @property
    def features(self) -> PipelineModel:
        def make():
            counting, counts = self._term_counts
            idf = feature_pipeline().getStages()[-1].fit(counts)
            model = PipelineModel(stages=[*counting.stages, idf])
            artifacts.save(model, self.root, "features")
            return model

        return self._get("features", make)

    @property
    def train_vectors(self) -> DataFrame:
        """(song_id, label, features) of the train side: the written counts, weighted; learners cache their own form of it."""
        idf = self.features.stages[-1]
        return idf.transform(self._term_counts[1]).select("song_id", "label", "features")

    def _model(self, name: str, fitter):
        def make():
            vectors, began = self.train_vectors, time.monotonic()
            model = fitter(vectors, self.params)
            self.seconds[name] = time.monotonic() - began
            artifacts.save(model, self.root, name)
            return model

        return self._get(name, make)

    @property
    def gbt(self):
        k = len(self.labels)
        return self._model("gbt", lambda v, p: fit_gbt_ovr(v, p, num_classes=k))

    @property
    def lr(self):
        return self._model("lr", fit_lr)

    @property
    def nb(self):
        return self._model("nb", fit_nb)

    @property
    def rf(self):
        return self._model("rf", fit_rf)

    @property
    def weighted_gbt(self):
        """The trees fitted with row weights that balance the classes."""
        k = len(self.labels)
        return self._model(
            "weighted_gbt", lambda v, p: fit_gbt_ovr(attach_class_weights(v, "label"), p, weight_col="weight", num_classes=k)
        )

    @property
    def labels(self) -> list[str]:
        return labels_of(self.features)

    def unseen_test_rows(self) -> int:
        """Test rows whose genre no train row has; the models leave them out."""
        return self.prep.test.where(~F.col("genre").isin(self.labels)).count()

    def fit(self, *names: str) -> None:
        """Fits the named models at the same time: none of them keeps the whole cluster busy."""
        self.train_vectors  # which all of them read
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    def ensemble(self) -> Ensemble:
        self.fit("gbt", "lr", "nb")
        return Ensemble(features=self.features, gbt=self.gbt, lr=self.lr, nb=self.nb, root=self.root)

    def test_vectors(self) -> DataFrame:
        """(song_id, genre, label, features) of test rows whose genre occurs in train."""
        return self.features.transform(self.prep.test).select("song_id", "genre", "label", "features")


def trained(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> Trained:
    """The memoised fitting state for ``data_dir``'s songs."""
    prep = prepared(spark, data_dir)
    key = _memo_key(spark, "trained", prep.path, params)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = Trained(spark, prep, params, fresh_dir(spark, "models"))
        return _MEMO[key]


def model_store(spark: SparkSession, root: str) -> ModelStore[Ensemble]:
    """The ensembles kept under ``root``."""
    return ModelStore(spark, root, Ensemble.load)


def log_vote_f1(predictions: DataFrame) -> float:
    f1 = weighted_f1(predictions, "label", "prediction").first()["f1"]
    log.info("weighted F1 of the vote on test: %.4f", f1 or 0.0)
    return f1
