"""Delimited text (CSV) with a header that round-trips every value exactly.

Fields holding separators, quotes or line breaks are quoted, quotes are escaped by
doubling, and outer spaces are kept, so line breaks, CR, commas, quotes, backslashes
and blanks survive. A null is an empty unquoted field and an empty string is a
quoted ``""``; reading uses multi-line records and no null
marker, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMON = {"header": True, "escape": '"', "quote": '"', "lineSep": "\n", "encoding": "UTF-8"}


def write_delimited(df: DataFrame, path: str) -> None:
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the file, named by its header, as text."""
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()
) -> DataFrame:
    """The columns of ``schema``, found by their header names in any order.

    Other columns are dropped. A column that the file lacks is null, unless it is
    ``required``: then a ValueError names it.
    """
    raw = read_text_columns(spark, path)
    if missing := [c for c in required if c not in raw.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    found = {f.name: F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None) for f in schema}
    return raw.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in schema])
