"""The feature stages: label index, tokens, stop words, hashed term counts, IDF.

Fitted on training rows only. The label indexer orders classes by training
frequency, most frequent first, ties by name; rows whose class was not seen in
training are skipped when the stages are applied. Scoring input carries no class,
so it goes through the text stages alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions.vectors import vector_parts
from genrecast.operators.terms import NUM_SLOTS, hashing_tf, stop_word_remover, tokenizer


def feature_pipeline(text_col: str = "lyrics", label_col: str = "genre", num_features: int = NUM_SLOTS) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol=label_col,
                outputCol="label",
                stringOrderType="frequencyDesc",
                handleInvalid="skip",
            ),
            tokenizer(text_col, "words"),
            stop_word_remover("words", "filtered_words"),
            hashing_tf("filtered_words", "raw_features", num_features),
            IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
        ]
    )


def labels_of(model: PipelineModel) -> list[str]:
    """Class names by label index."""
    return list(model.stages[0].labels)


def text_stages(model: PipelineModel) -> PipelineModel:
    """The fitted stages after the label indexer, for input without a class."""
    return PipelineModel(stages=list(model.stages[1:]))


def decode(labels: list[str], label: F.Column) -> F.Column:
    """Class name of a numeric label, from the fitted label order."""
    names = F.array(*[F.lit(x) for x in labels])
    return F.element_at(names, (label + 1).cast("int"))


def as_arrays(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replaces a vector column by ``feature_indices`` and ``feature_values`` arrays."""
    parts = vector_parts(F.col(vector_col))
    return df.withColumn("feature_indices", parts["indices"]).withColumn(
        "feature_values", parts["values"]
    ).drop(vector_col)
