"""Majority vote over model predictions, as native column expressions.

The rule is that of ``collections.Counter(votes).most_common(1)``: the most frequent
value wins and a tie goes to the value that appears first in model order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_of_three(first: Column, second: Column, third: Column) -> Column:
    """Vote of three models; all three different goes to ``first``."""
    return F.when(second == third, second).otherwise(first)


def majority_vote(*votes: Column) -> Column:
    """Vote of any number of models, first-in-order wins ties."""
    arr = F.array(*votes)
    counts = F.transform(arr, lambda v: F.size(F.filter(arr, lambda w: w == v)))
    return F.element_at(arr, F.array_position(counts, F.array_max(counts)).cast("int"))
