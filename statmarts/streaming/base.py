"""Shared streaming utilities: reading feeds, starting queries, and deduplicating rows."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statmarts.runtime import files
from statmarts.runtime.session import default_settings
from statmarts.schemas import SCHEMAS
from statmarts.sources.folder import FolderSource
from statmarts.storage.batches import BatchTable

# A backlog is split into micro-batches of this size, so a failure reprocesses only one of them.
MAX_BATCH_BYTES = 2**40

# RocksDB keeps state on disk rather than on the heap, and checkpoints only its new files.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state stores on an executor share one memory budget for buffers, indexes and cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "512",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "32",
    # Changelog checkpointing would keep a batch's rows in memory after the task has finished.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Joins use one state store per partition instead of four. Resumed jobs keep their old format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the table's schema."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    # Use a glob so the path can be either a single file or a folder.
    pattern = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


class StreamJob(ABC):
    """Base class for streaming queries that store their checkpoint and output in ``folder``.

    A job restarted on the same folder resumes from its checkpoint with exactly-once semantics.
    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; without one, it
    processes the available files and terminates.
    """

    # Feeds are read as streams; lookups are static tables read when the job starts.
    feeds: ClassVar[Sequence[str]]
    lookups: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self._spark = spark
        self._folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def follow(self, location: str) -> StreamingQuery:
        """Start the job on a source folder in which each feed is a Parquet file or folder."""
        source = FolderSource(self._spark, location)
        streams = [
            read_parquet_stream(self._spark, source.path(table), table)
            for table in self.feeds
        ]
        return self.start(*streams, *map(source.read, self.lookups))

    @abstractmethod
    def start(self, *tables: DataFrame) -> StreamingQuery:
        """Start the job on its feeds (from any streaming source) and its lookup tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch may be replayed."""

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> BatchTable:
        return BatchTable(self._spark, files.safe_join(self._folder, name), schema, key)

    def _start(self, stream: DataFrame, output_mode: str) -> StreamingQuery:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            self.store_batch
        )
        writer = writer.option(
            "checkpointLocation", files.safe_join(self._folder, "checkpoint")
        )
        with default_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.trigger(**self._trigger).start()


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, keeping a 32-byte digest in state for each distinct row."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return deduplicate_by_key(stream.withColumn("_digest", digest), "_digest").drop(
        "_digest"
    )


def count_local_duplicates(stream: DataFrame) -> DataFrame:
    """Collapse duplicates within each Arrow batch and count them in ``copies``, with no shuffle."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return stream.mapInArrow(
        count_duplicates, f"{stream.schema.toDDL()}, copies bigint"
    )


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of ``key``, no matter how late its duplicates arrive.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key, so
    each Arrow batch is deduplicated map-side first to limit skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
