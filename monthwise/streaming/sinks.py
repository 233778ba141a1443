"""Output table and checkpoint locations for streaming jobs, and the writers that use them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from monthwise.runtime.session import temporary_settings
from monthwise.sources.stored import StoredTable

# Rows can arrive arbitrarily late, so state never expires and must be stored on disk, not on heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class LiveTable:
    """A job's active streaming queries and a callable that reads their output table."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one query fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its output table."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """Output and checkpoint directory for one streaming job. Reusing it resumes the job.

    ``every`` sets a processing-time trigger, such as ``"1 minute"``, that keeps the job running.
    Without it, the job processes all available data and stops. ``partitions`` sets the number of
    state partitions (one per core by default) and cannot be changed after the first run.
    """

    path: str
    every: str | None = None
    partitions: int | None = None

    def __truediv__(self, name: str) -> Sink:
        return replace(self, path=f"{self.path}/{name}")

    @property
    def table_path(self) -> str:
        return f"{self.path}/table"

    def keep_totals(self, totals_df: DataFrame) -> LiveTable:
        """Overwrite the table with a small streaming aggregate after each micro-batch."""
        table = StoredTable(totals_df.sparkSession, self.table_path)
        table.create_if_absent(totals_df.schema)
        writer = totals_df.writeStream.outputMode("complete")
        writer = writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
        return self._start(table.spark, writer, table.read)

    def keep_merged(self, df: DataFrame, table: StoredTable) -> LiveTable:
        """Merge each micro-batch exactly once into a table located at ``table_path``."""
        table.create_if_absent(df.schema)
        writer = df.writeStream.foreachBatch(
            lambda batch, batch_id: table.merge(batch, batch_id)
        )
        return self._start(table.spark, writer, table.read)

    def keep_appended(self, df: DataFrame) -> LiveTable:
        """Append each micro-batch. The file sink's metadata log hides files from failed writes."""
        spark = df.sparkSession
        writer = df.writeStream.format("parquet").option("path", self.table_path)
        reader = spark.read.schema(df.schema)
        return self._start(spark, writer, lambda: reader.parquet(self.table_path))

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        read_table: Callable[[], DataFrame],
    ) -> LiveTable:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint").trigger(
            **trigger
        )
        num_partitions = self.partitions or spark.sparkContext.defaultParallelism
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        if spark.conf.get(_STATE_STORE, None) in (
            None,
            _ROCKSDB_SETTINGS[_STATE_STORE],
        ):
            settings |= _ROCKSDB_SETTINGS
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with temporary_settings(spark, settings):
            return LiveTable((writer.start(),), read_table)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Streaming deduplication shuffles every duplicate to the task that owns the key. Each Arrow
    batch is therefore deduplicated before the shuffle, so that a hot key cannot overload that task.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates()
