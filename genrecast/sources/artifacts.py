"""Storage of fitted feature stages and models with Spark ML persistence."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegressionModel,
    NaiveBayesModel,
    OneVsRestModel,
    OneVsRestModelWriter,
    RandomForestClassificationModel,
)
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import SparkSession

PARTS = {
    "features": PipelineModel,
    "gbt": OneVsRestModel,
    "lr": LogisticRegressionModel,
    "nb": NaiveBayesModel,
    "rf": RandomForestClassificationModel,
    "confidence": LogisticRegressionModel,
}


#: Binary models that are written or read at the same time; each takes a few very short jobs.
AT_ONCE = 8


class _OneVsRestWriter(OneVsRestModelWriter):
    """Writes what ``OneVsRestModel.save`` does, several binary models at a time."""

    def saveImpl(self, path: str) -> None:
        model = self.instance
        params = DefaultParamsWriter.extractJsonParams(model, ["classifier"])
        classes = {"numClasses": len(model.models)}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extraMetadata=classes, paramMap=params)
        parts = {"classifier": model.getClassifier()} | {f"model_{i}": m for i, m in enumerate(model.models)}
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(lambda name: parts[name].save(f"{path}/{name}"), parts))


def _load_one_vs_rest(path: str) -> OneVsRestModel:
    """Boosted trees as ``OneVsRestModel.load`` reads them, several binary models at a time."""
    saved = DefaultParamsReader.loadMetadata(path, SparkSession.active())
    with ThreadPoolExecutor(AT_ONCE) as pool:
        models = list(pool.map(lambda i: GBTClassificationModel.load(f"{path}/model_{i}"), range(saved["numClasses"])))
    model = OneVsRestModel(models=models)
    model._resetUid(saved["uid"])
    model.set(model.classifier, GBTClassifier.load(f"{path}/classifier"))
    DefaultParamsReader.getAndSetParams(model, saved, skipParams=["classifier"])
    return model


def save(model, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/{name}"
    writer = _OneVsRestWriter(model) if isinstance(model, OneVsRestModel) else model.write()
    writer.overwrite().save(path)
    return path


def load(root: str, name: str):
    path = f"{root.rstrip('/')}/{name}"
    return _load_one_vs_rest(path) if PARTS[name] is OneVsRestModel else PARTS[name].load(path)
