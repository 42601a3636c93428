"""Voting over predictions that arrive as separate per-model tables.

The tables are joined on the real row key, never on generated ids, so the result does
not depend on row order or partitioning. Each join shuffles on the key once; the
second join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrecast.functions.vote import majority_of_three


def vote(df: DataFrame, first: str = "gbt_pred", second: str = "lr_pred", third: str = "nb_pred") -> DataFrame:
    """Adds ``prediction``: second when second = third, else first."""
    return df.withColumn("prediction", majority_of_three(F.col(first), F.col(second), F.col(third)))


def combine_predictions(gbt: DataFrame, lr: DataFrame, nb: DataFrame, key: str) -> DataFrame:
    """Rows present in all three tables, with each model's vote and the majority."""
    joined = gbt.join(lr, key).join(nb, key)
    return vote(joined).select(key, "gbt_pred", "lr_pred", "nb_pred", "prediction")
