"""Replay historical data through a streaming job to verify its output and restart recovery."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from monthwise.runtime.concurrency import parallel_map
from monthwise.runtime.folders import scratch_folder
from monthwise.runtime.sizing import is_small, useful_cores
from monthwise.sources.tables import (
    CATALOG_PREFIX,
    read_stream,
    read_tables,
    table_path,
)
from monthwise.streaming.sinks import LiveTable, Sink

# Minimum number of micro-batches per replayed table, and maximum number of files per micro-batch.
BATCHES = 3
MAX_FILES_PER_BATCH = 2_000


def _prepare_replay_files(
    source: str, table: str, df: DataFrame
) -> tuple[str, list[str]]:
    """Return a folder from which the table can be streamed in several batches, and its files.

    The table's own folder is used where possible. The table is copied to scratch space only if it
    has too few files, its types differ from the declared schema, or it comes from the catalog.
    """
    spark = df.sparkSession
    if (
        not source.startswith(CATALOG_PREFIX)
        and len(files := df.inputFiles()) >= BATCHES
    ):
        stored_types = dict(spark.read.parquet(unquote(files[0])).dtypes)
        if all(
            stored_types.get(name, declared_type) == declared_type
            for name, declared_type in df.dtypes
        ):
            return table_path(source, table), sorted(files)
    folder = scratch_folder(spark, "history").path
    file_count = BATCHES * (1 if is_small(df) else useful_cores(df))
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / file_count)).parquet(
        folder
    )
    return folder, sorted(spark.read.schema(df.schema).parquet(folder).inputFiles())


def _build_replay_streams(source: str, table: str, df: DataFrame) -> list[DataFrame]:
    """Return two streams of the table: one limited to its first batch, and one over all files."""
    folder, files = _prepare_replay_files(source, table, df)
    files_per_batch = min(max(1, math.ceil(len(files) / BATCHES)), MAX_FILES_PER_BATCH)
    first_batch_names = [
        unquote(path.rpartition("/")[2]) for path in files[:files_per_batch]
    ]
    first_batch_glob = (
        "{"
        + ",".join(re.sub(r"[^\w.-]", "?", name) for name in first_batch_names)
        + "}"
    )
    return [
        read_stream(df.sparkSession, folder, table, files_per_batch, glob)
        for glob in (first_batch_glob, "*")
    ]


def replay(
    spark: SparkSession,
    source: str,
    job: Callable[..., LiveTable],
    stream_tables: Sequence[str],
    static_tables: Sequence[str] = (),
) -> DataFrame:
    """Run a job over a source's history, with one stop and restart, and return its final table.

    The job receives ``stream_tables`` as streams, ``static_tables`` as batch DataFrames, and a new
    sink in shared scratch space.
    """
    history = dict(zip(stream_tables, read_tables(spark, source, *stream_tables)))
    dimensions = read_tables(spark, source, *static_tables)
    num_partitions = max(map(useful_cores, history.values()))
    sink = Sink(scratch_folder(spark, "replay").path, partitions=num_partitions)
    for streams in zip(
        *parallel_map(
            spark, lambda item: _build_replay_streams(source, *item), history.items()
        )
    ):
        live_table = job(*streams, *dimensions, sink)
        live_table.wait()
    return live_table.read()
