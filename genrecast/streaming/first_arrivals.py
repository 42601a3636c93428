"""Lets every request through once, however often it is sent, by what the stream remembers.

The ids seen so far are keyed streaming state, kept on disk. A batch looks up its own ids only,
so its time does not grow with the requests answered before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Groups that the ids are dealt into. One call of the processor serves a whole group.
GROUPS = 1000


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, as keyed state needs; the session is left as it was."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


class _Once(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "request_id long", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers: object) -> Iterator[Row]:
        first: dict[int, Row] = {}
        for r in rows:
            if r.request_id not in first or r.arrived_at < first[r.request_id].arrived_at:
                first[r.request_id] = r
        for request_id, r in first.items():
            if not self.seen.containsKey((request_id,)):
                self.seen.updateValue((request_id,), (True,))
                yield Row(**{c: r[c] for c in r.__fields__ if c != "group"})

    def close(self) -> None:
        pass


def first_of_stream(requests: DataFrame) -> DataFrame:
    """The first row of every request_id of the stream ``requests``, with its columns as they are.

    Of rows that arrive in one batch, that with the earliest arrived_at is taken.
    """
    grouped = requests.withColumn("group", F.pmod(F.xxhash64("request_id"), F.lit(GROUPS))).groupBy("group")
    return grouped.transformWithState(_Once(), requests.schema, "append", "none")
