"""Keeps a naive Bayes model up to date as songs are delivered, without reading old lyrics again.

Streaming state holds the ids delivered so far and the counts of each genre and slot. After each
delivery the model made from the counts is saved as a version of its own and put into service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genrecast.functions.split import is_train
from genrecast.operators.slot_bayes import MODEL, count_slots, model_of
from genrecast.session import fresh_dir
from genrecast.sources.model_store import ModelStore
from genrecast.sources.schemas import SONGS
from genrecast.streaming.first_arrivals import rocksdb_state
from genrecast.streaming.scoring_stream import file_stream, table_source


def growing_models(spark: SparkSession, root: str) -> ModelStore[DataFrame]:
    """The models kept under ``root``, as tables of genre, slot, prior, idf and theta."""
    return ModelStore(spark, root, lambda path: spark.read.schema(MODEL).parquet(f"{path}/model"))


def start_growing(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, interval: str | None = None
) -> StreamingQuery:
    """Starts a stream that adds the train songs among the files of ``source`` to the model in ``root``.

    A song delivered again counts once. The stream ends when all that is there is counted, or goes
    on if ``interval`` says how often to look for new files. After a stop it resumes from its
    counts; a delivery under way is then counted again from the state before it.
    """
    store = growing_models(spark, root)

    def save(counts: DataFrame, batch: int) -> None:
        version = store.new_version()
        path = store.path(version)
        counts.write.parquet(f"{path}/counts")
        model_of(spark.read.schema(counts.schema).parquet(f"{path}/counts")).write.parquet(f"{path}/model")
        store.promote(version)

    songs = file_stream(spark, source, SONGS, max_files_per_trigger)
    usable = songs.where("genre is not null and lyrics is not null").where(is_train(songs["song_id"]))
    counts = count_slots(usable.dropDuplicates(["song_id"]))
    with rocksdb_state(spark):
        return (
            counts.writeStream.outputMode("complete")
            .foreachBatch(save)
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**({"processingTime": interval} if interval else {"availableNow": True}))
            .start()
        )


def grow_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the song table of a data folder into a growing model; return the model in service."""
    root = fresh_dir(spark, "growing-model")
    start_growing(spark, table_source(data_dir, "songs"), root).awaitTermination()
    return growing_models(spark, root).load()
