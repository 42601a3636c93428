"""Keyed hash split: a row's side depends on its key alone.

bucket = first 8 hex digits of the MD5 of the key written in decimal, as an unsigned
32-bit number, modulo 100. Adding rows or repartitioning never moves existing rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_PERCENT = 80


def md5_hex(key: Column) -> Column:
    return F.md5(key.cast("string"))


def md5_bucket(key: Column) -> Column:
    return (F.conv(F.substring(md5_hex(key), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_train(key: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    return md5_bucket(key) < train_percent
